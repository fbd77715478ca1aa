"""Jobs that apply the operators to the tables in a data directory, using production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from storekeep.llm.arc_conversion import convert_archives
from storekeep.llm.batches import text_bytes
from storekeep.llm.conversations import repair_conversations
from storekeep.llm.decontamination import flag_contaminated
from storekeep.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, collapse_periodic_runs
from storekeep.llm.quality import evaluate_quality
from storekeep.llm.repeats import deduplicate_substrings
from storekeep.llm.sentence_pieces import encode_pieces
from storekeep.llm.sharding import assign_shards, write_shards
from storekeep.llm.simhash import near_duplicate_groups
from storekeep.llm.surrogates import derive_corpus_key, replace_personal_data
from storekeep.llm.token_files import read_token_files, write_token_files
from storekeep.llm.token_ledger import TokenLedger, count_tokens
from storekeep.llm.tokenizing import tokenizer_path
from storekeep.llm.top_k import SCALE, BallTreeIndex, quantize
from storekeep.sources.tables import read_table
from storekeep.workspace import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.storekeep.surrogates.secret"


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 8,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Shuffle the documents into shards of equal row count and return each document's position, size and checksum.

    If ``out_dir`` is set, the shards are written there and the result is read back from them.
    """
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), shards, seed)
    if out_dir:
        write_shards(sharded_df, out_dir)
        sharded_df = spark.read.schema(sharded_df.schema).parquet(out_dir)
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and boilerplate line count, and flag whether it passes the filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_removed_lines", "n_removed_words", "depleted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the documents as seekable token files, then read back each document's offset, token count and checksum."""
    token_dir = out_dir or new_scratch_path(spark, "tokens")
    vocabulary_path = tokenizer_file or tokenizer_path(WORD_VOCABULARY)
    write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, vocabulary_path, end_id
    )
    return read_token_files(spark, token_dir).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items and list the matching item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged_df = flag_contaminated(documents, benchmark)
    return flagged_df.select(
        "doc_id", "contaminated", "item_ids", "lcs_share", "by_cosine"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = encode_pieces(documents, model_file or tokenizer_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "piece_ids", size("piece_ids").alias("n_pieces"), "round_trip"
    )


def report_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the deduplicated text."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and return each document's text with the surrogate spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        documents, get_pseudonymization_key(documents)
    ).withColumn("n_replaced", size("surrogates"))


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    batch_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply the documents as one batch to the token ledger at ``out_dir`` and return the rollup of its totals.

    An optional ``change`` column marks each row as 'insert', 'revise' or 'delete'. Without it, all rows are inserts.
    """
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or tokenizer_path(WORD_VOCABULARY),
    )
    ledger = TokenLedger(spark, out_dir)
    ledger.apply(
        (
            counts_df
            if "change" in counts_df.columns
            else counts_df.withColumn("change", lit("insert"))
        ),
        batch_id,
    )
    return ledger.rollup()


def convert_arc_files(spark: SparkSession, arc_dir: str, *, out_dir: str) -> DataFrame:
    """Convert the ARC files under ``arc_dir`` to WARC in the new directory ``out_dir`` and return a per-file report."""
    return convert_archives(spark, arc_dir, out_dir)


def run_conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after a minimum-cost structural repair, with an audit of the edits."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def best_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    every: int = 50,
    scale: int = SCALE,
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each embedding whose id is divisible by ``every``.

    Components are quantized first (multiplied by ``scale`` and floored), so scores are integers and ties are exact.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale).alias("vector")
    )
    return BallTreeIndex.build(vectors).search(
        vectors.filter(col("vec_id") % every == 0), k
    )


def collapse_loops(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Return each document's periodically repeating spans and its text with the repeats removed."""
    return collapse_periodic_runs(
        read_table(spark, data_dir, "documents"), min_words, min_repeats
    )


def get_pseudonymization_key(documents: DataFrame) -> str:
    """Return the key from the Spark session config. If unset, derive it from the corpus; never use a public default."""
    if key := documents.sparkSession.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so surrogates hold for this corpus only", SURROGATE_KEY_SETTING
    )
    return derive_corpus_key(documents)
