"""Encode benchmark items as term ids and mask the template text shared across many items."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from storekeep.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    split_words,
    with_computed_columns,
)
from storekeep.llm.latent_space import Passages, get_term_dtype
from storekeep.operators.skew import balanced_join
from storekeep.workspace import write_through

# Words are hashed into this many slots, which bounds the size of the vocabulary sent to every task.
_HASH_SLOTS = 1 << 24
_SPARK_HASH_SEED = 42
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7F]"
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words with punctuation removed, and the index of each word's source text."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " ")
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
    )
    return split_words(
        from_byte_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Benchmark terms, numbered from 1 by descending frequency. ``sizes`` holds each term's length in words."""

    slots: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> "Vocabulary":
        """Build from all texts and answers. A Han character counts as 0.5 words, other unspaced letters as 0.25."""

        def tokenize(texts: pa.Array) -> list[pa.Array]:
            words, text_idx = split_normalized_words(texts)
            return [
                pa.ListArray.from_arrays(
                    np.searchsorted(text_idx, np.arange(len(texts) + 1)), words
                )
            ]

        texts = items.select(concat_ws(" ", "text", "answer").alias("words"))
        word = col("word")
        size = when(word.rlike(r"\p{IsHan}"), 0.5).when(
            word.rlike(_UNSPACED_LETTER.replace("{", "{Is")), 0.25
        )
        term_stats = (
            with_computed_columns(
                texts, [col("words")], "words array<string>", tokenize
            )
            .select(explode("words").alias("word"))
            .groupBy(pmod(xxhash64(word), lit(_HASH_SLOTS)).cast("int").alias("slot"))
            .agg(
                count("*").alias("uses"),
                F.max(size.otherwise(1)).cast("float").alias("size"),
            )
            .toArrow()
            .sort_by([("uses", "descending"), ("slot", "ascending")])
        )
        return cls(
            term_stats["slot"].combine_chunks(),
            np.insert(term_stats["size"].to_numpy(), 0, 0),
        )

    @property
    def terms(self) -> int:
        """The number of term ids, including 0 for out-of-vocabulary words."""
        return len(self.sizes)

    def pack(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary sequence of term ids."""
        words, text_idx = split_normalized_words(texts)
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = (
            np.array(
                [xxh64_intdigest(word, _SPARK_HASH_SEED) for word in unique_words],
                np.uint64,
            )
            % _HASH_SLOTS
        )
        term_lookup = (
            pc.index_in(slots.astype(np.int32), self.slots).fill_null(-1).to_numpy() + 1
        )
        term_ids = term_lookup.astype(get_term_dtype(self.terms))[
            dict_encoded.indices.to_numpy()
        ]
        offsets = (
            np.searchsorted(text_idx, np.arange(len(texts) + 1)) * term_ids.itemsize
        )
        return from_byte_buffer(term_ids, offsets).cast(pa.binary())


def encode_items(
    items: DataFrame, vocabulary: Vocabulary, ngram_size: int, max_doc_freq: int
) -> DataFrame:
    """Return each ``item_id`` with its ``whole`` text, ``answer`` and masked ``terms`` encoded as term ids.

    ``terms`` is the full text with 0 for every word in an n-gram of ``ngram_size`` words that occurs in more than
    ``max_doc_freq`` distinct texts. If fewer than ``ngram_size`` words remain, the entire text is masked.
    """

    def encode_batch(texts: pa.Array, answers: pa.Array) -> tuple[pa.Array, ...]:
        passages = Passages(encoded_texts := vocabulary.pack(texts), vocabulary.terms)
        hashes, ngram_starts = passages.runs(ngram_size)
        offsets = np.searchsorted(
            passages.owners[ngram_starts], np.arange(len(texts) + 1)
        )
        return (
            encoded_texts,
            vocabulary.pack(answers),
            pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
        )

    def mask_template_terms(
        encoded_text: bytes, ngram_starts: list[int] | None
    ) -> bytes:
        terms = np.frombuffer(encoded_text, get_term_dtype(vocabulary.terms)).copy()
        terms[
            np.add.outer(np.array(ngram_starts or [], int), np.arange(ngram_size))
        ] = 0
        return (terms * (np.count_nonzero(terms) >= ngram_size)).tobytes()

    output_ddl = "text binary, answer binary, runs array<bigint>"
    encoded_df = write_through(
        with_computed_columns(
            items, [col("text"), col("answer")], output_ddl, encode_batch
        )
    )
    encoded_df = encoded_df.withColumnRenamed("text", "whole").withColumn(
        "key", xxhash64("whole")
    )
    ngrams = encoded_df.select("key", posexplode("runs").alias("place", "run"))
    frequent_ngrams = (
        ngrams.groupBy("run")
        .agg(count_distinct("key").alias("texts"))
        .filter(col("texts") > max_doc_freq)
    )
    template_positions = (
        balanced_join(ngrams, frequent_ngrams, ["run"])
        .groupBy("key")
        .agg(collect_set("place").alias("terms"))
    )
    annotated_df = balanced_join(encoded_df, template_positions, ["key"], "left").drop(
        "key", "runs"
    )
    return write_through(
        with_computed_columns(
            annotated_df,
            [col("whole"), col("terms")],
            "terms binary",
            lambda texts, positions: [
                list(map(mask_template_terms, texts.to_pylist(), positions.to_pylist()))
            ],
        )
    )


class ItemBlock:
    """A block of :func:`encode_items` rows loaded as passages. ``whole`` and ``own`` are aligned one to one."""

    def __init__(self, rows: pa.Table, vocabulary: Vocabulary):
        rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
        self.ids = rows["item_id"].to_pylist()
        self.sizes = vocabulary.sizes
        self.whole, self.own, self.answers = (
            Passages(rows[name].combine_chunks(), vocabulary.terms)
            for name in ("whole", "terms", "answer")
        )
