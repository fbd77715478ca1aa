"""Pipeline that cleans raw documents and encodes them as SentencePiece token IDs.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns and recompute ``n_chars`` for any text they modify.

Every stage requires only ``doc_id`` and ``text``, accepts nulls in any column, processes long texts without
truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when, xxhash64

from storekeep.llm.decontamination import flag_contaminated
from storekeep.llm.jobs import PIECE_MODEL, get_pseudonymization_key
from storekeep.llm.quality import evaluate_quality
from storekeep.llm.sentence_pieces import encode_pieces
from storekeep.llm.simhash import drop_near_duplicates
from storekeep.llm.surrogates import replace_personal_data
from storekeep.llm.tokenizing import tokenizer_path
from storekeep.sources.tables import read_table
from storekeep.workspace import write_through


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are too short, repetitive or mostly boilerplate.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together. Rows without a ``source``
    are treated as coming from the same host.
    """
    host = col("document.source") if "source" in docs.columns else lit("")
    passed_df = evaluate_quality(
        _wrap_documents(docs).withColumn("source", host)
    ).filter("kept")
    return _unwrap_documents(passed_df.withColumn("text", col("clean_text")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Null and empty texts form one cluster. Exactly one row is kept per cluster, even with duplicate IDs or rows.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Identical texts are kept or dropped together.
    """
    flagged_df = flag_contaminated(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(flagged_df.filter(~col("contaminated")))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values.

    No rows are dropped. Null and empty texts are unchanged, and identical texts get identical replacements.
    """
    return _unwrap_documents(
        replace_personal_data(_wrap_documents(docs), get_pseudonymization_key(docs))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, replacing it with ``piece_ids``, the token count ``n_pieces`` and a ``round_trip`` flag.

    No rows are dropped, and a null text has no tokens. The three output columns overwrite any of the same name.
    """
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).withColumn(
        "n_pieces", size("piece_ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input columns in ``document`` so operators cannot overwrite them.

    The struct stores a hash instead of the text, which is used later to detect changes.
    """
    document = struct("*").withField("text", xxhash64("text"))
    return docs.select(document.alias("document"), "doc_id", "text")


def _unwrap_documents(df: DataFrame) -> DataFrame:
    """Restore the columns nested by :func:`_wrap_documents`, using the current ``text``."""
    document = col("document")
    if "n_chars" in df.schema["document"].dataType.names:
        n_chars = length("text").cast(
            df.schema["document"].dataType["n_chars"].dataType
        )
        text_changed = document["text"] != xxhash64("text")
        document = document.withField(
            "n_chars", when(text_changed, n_chars).otherwise(document["n_chars"])
        )
    return df.select(document.withField("text", col("text")).alias("document")).select(
        "document.*"
    )
