"""Generate the design manual for a site's serving database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, upper, when

from storekeep.functions.layers import dictionary_type_name
from storekeep.functions.quoting import markdown_text
from storekeep.functions.text import null_to_empty, render_template
from storekeep.operators.catalog import TABLE_KEY, described_tables, is_described_column
from storekeep.operators.name_lists import apply_deny_list
from storekeep.operators.ordering import with_row_number

# The columns of each section's table, mapped to their headers.
_COLUMN_HEADERS = {
    "column_name": "Column",
    "column_type": "Type",
    "allow_null": "Nullable",
    "default_value": "Default",
    "column_comment": "Description",
}


def column_specifications(columns: DataFrame) -> DataFrame:
    """Format documented columns for the manual. Sequence defaults are blank, and current-time defaults show 'now'."""
    default = null_to_empty("column_default")
    display_default = (
        when(default.startswith("nextval"), "")
        .when(default.contains("now"), "now")
        .otherwise(default)
    )
    return columns.filter(is_described_column()).select(
        "table_id",
        "ordinal",
        upper("column_name").alias("column_name"),
        upper(dictionary_type_name(col("column_type"))).alias("column_type"),
        when(col("not_null"), "").otherwise("Y").alias("allow_null"),
        display_default.alias("default_value"),
        "column_comment",
    )


def manual_rows(
    tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Return the column specifications, section number and heading of each documented table not on the deny list."""
    included_tables = apply_deny_list(
        described_tables(tables, columns), name_lists, "manual_deny"
    )
    return (
        with_row_number(included_tables, ["site_id"], ["table_name"], "section")
        .join(column_specifications(columns), "table_id")
        .select(
            *TABLE_KEY,
            "ordinal",
            render_template("1.{section}", section="section").alias("section_no"),
            render_template(
                "{name} {comment}", name="table_name", comment="table_comment"
            ).alias("heading"),
            *_COLUMN_HEADERS,
        )
    )


def tables_left_out(
    tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Return the tables that belong in the manual but have no documented columns."""
    return apply_deny_list(
        described_tables(tables, columns, "left_anti"), name_lists, "manual_deny"
    ).select(*TABLE_KEY)


def render_manual_markdown(rows: DataFrame) -> DataFrame:
    """Render :func:`manual_rows` as Markdown ``text``. Sort by ``table_name`` and ``ordinal`` when writing it."""

    def format_row(*cells: Column) -> Column:
        return concat(lit("| "), concat_ws(" | ", *cells), lit(" |"))

    chapter_header = render_template("# 1 Tables of site {site}", site="site_id")
    section_header = concat_ws(
        "\n",
        render_template(
            "\n## {number} {heading}\n",
            number="section_no",
            heading=markdown_text("heading"),
        ),
        format_row(*map(lit, _COLUMN_HEADERS.values())),
        format_row(*(lit("---") for _ in _COLUMN_HEADERS)),
    )
    sections = rows.select(*TABLE_KEY, "section_no", "heading").distinct()
    return (
        rows.select(
            *TABLE_KEY,
            "ordinal",
            format_row(*map(markdown_text, _COLUMN_HEADERS)).alias("text"),
        )
        .unionByName(
            sections.select(*TABLE_KEY, section_header.alias("text")),
            allowMissingColumns=True,
        )
        .unionByName(
            rows.select("site_id").distinct().withColumn("text", chapter_header),
            allowMissingColumns=True,
        )
    )
