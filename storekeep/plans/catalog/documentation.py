"""Jobs that generate documentation from the catalogs and check documentation coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import comments, manual, outline, similarity
from storekeep.operators.catalog import SERVING
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_catalog, read_table
from storekeep.workspace import materialize


def column_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design manual specification of every commented serving column, ignoring the deny list."""
    tables, columns = read_catalog(spark, data_dir)
    return (
        SERVING.tables(tables)
        .join(manual.column_specifications(columns), "table_id")
        .drop("table_id", "table_comment")
    )


def design_manual(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Generate each site's design manual, with a numbered section of column specifications per serving table.

    The manuals are written as Markdown to a timestamped folder in ``design_manual``. Tables with no commented
    columns are omitted and reported in ``tables_left_out``.
    """
    inputs = (*read_catalog(spark, data_dir), read_table(spark, data_dir, "name_lists"))
    rows = materialize(manual.manual_rows(*inputs))
    output = JobOutput(spark, out_dir)
    output.publish_documents(
        "design_manual", manual.render_manual_markdown(rows), ["table_name", "ordinal"]
    )
    output.publish("tables_left_out", manual.tables_left_out(*inputs))
    return rows


def outline_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of contents for each site's catalog, numbering platforms, schemas and tables as 1, 1.1 and 1.1.1."""
    return outline.number_headings(
        outline.catalog_headings(read_table(spark, data_dir, "catalog_tables")),
        "site_id",
    )


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute table and column comment coverage by layer, with totals per platform and site."""
    return comments.comment_coverage(*read_catalog(spark, data_dir))


def column_comment_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a comment for each uncommented column, based on the site's other columns with the same name."""
    return comments.suggest_comments(*read_catalog(spark, data_dir))


def copy_table_candidates(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find potential duplicate tables: pairs in the same schema with nearly identical columns."""
    return similarity.find_similar_tables(*read_catalog(spark, data_dir), threshold)
