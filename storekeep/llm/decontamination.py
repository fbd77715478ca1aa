"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    xxhash64,
)

from storekeep.llm.batches import (
    MEGABYTE,
    ddl_to_arrow_schema,
    slice_batches,
    unique_column_name,
    text_or_empty,
    with_computed_columns,
)
from storekeep.llm.benchmark_items import ItemBlock, Vocabulary, encode_items
from storekeep.llm.latent_space import PASSAGE_WORDS, SLICE_BYTES, LatentSpace, Passages
from storekeep.llm.passage_index import CosineIndex, NgramIndex
from storekeep.workspace import create_small_df, write_through

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = """
    doc_id bigint, text_hash bigint, item_id bigint, word_offset bigint, cosine double, by_cosine boolean,
    lcs_share double, answer_found boolean"""
_ITEM_BYTES = 64
_MAX_CHANCE_PROBABILITY = 0.01


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for benchmark contamination detection.

    An n-gram of ``run_words`` words shared by more than ``max_sharing_items`` items is treated as template text, such
    as an instruction, and is not evidence of contamination. Items are retrieved by their non-template words.

    A corpus passage and a benchmark passage form a candidate pair if their cosine similarity in ``rank`` dimensions
    is at least ``min_cosine``, scaled by the fraction of a passage the item can fill. The corpus passage must also
    cover ``min_overlap`` of the benchmark passage's TF-IDF weight. ``probes`` sets how many index cells are searched
    for a large benchmark; infinity searches all of them. Passages that share an n-gram of ``run_words`` words are
    candidates regardless of similarity, so surrounding text cannot hide a verbatim copy.

    Each candidate item is then verified against the context around the passage. It matches if they share
    ``copy_run_words`` consecutive words, or if their longest common subsequence (LCS) covers ``copy_share`` of the
    item. The threshold drops to ``paraphrase_share`` if the item's answer is also present, or if it has no answer.
    However, a few scattered or common words can match by chance. For items without an answer, a paraphrase shorter
    than ``copy_run_words`` must therefore fit in a window of twice the item's length, and one shorter than
    ``run_words`` must also cover ``paraphrase_share`` of the item's weight.

    An item with fewer than ``run_words`` non-template words matches only if it appears in full, along with its answer
    if it has one. Items likely to occur in the corpus by chance, such as "true" or "all of it", are ignored and
    listed in a warning.

    Tasks receive the benchmark's term ids in blocks of about ``block_bytes``. All blocks share one latent space.
    """

    rank: int = 96
    min_cosine: float = 0.5
    min_overlap: float = 0.3
    probes: float = 4
    copy_share: float = 0.75
    paraphrase_share: float = 0.55
    run_words: int = 8
    copy_run_words: int = 13
    max_sharing_items: int = 4
    block_bytes: int = 8 * MEGABYTE


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row of match evidence per document row and benchmark item found in it.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Words are lowercased runs of letters and
    digits, or single characters in scripts without spaces. The vocabulary is limited to the benchmark's words, since
    no other word contributes to cosine similarity with it. Texts are tokenized once; fitting and search read the much
    smaller term ids. ``by_cosine`` is false for matches retrieved only through a shared n-gram.

    Null and empty texts never match. Ids may be null or duplicated; ``text_hash`` identifies the matching text.
    """
    answer = (
        make_valid_utf8(col("answer").cast("string"))
        if "answer" in benchmark.columns
        else lit(None)
    )
    distinct_items = benchmark.select(
        col("item_id").cast("bigint"),
        text_or_empty().alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    ).distinct()
    if (vocabulary := Vocabulary.of(distinct_items)).terms == 1:
        return create_small_df(documents.sparkSession, [], _MATCHES_SCHEMA)
    items = encode_items(
        distinct_items, vocabulary, settings.run_words, settings.max_sharing_items
    )
    texts = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        text_or_empty().alias("terms"),
    )
    corpus = write_through(
        with_computed_columns(
            texts,
            [col("terms")],
            "terms binary",
            lambda batch: [vocabulary.pack(batch)],
        )
    )
    space = LatentSpace.fit(corpus, items, vocabulary.terms, settings.rank)

    (total_bytes,) = items.agg(
        F.sum(length("whole") + length("answer") + _ITEM_BYTES)
    ).first()
    match_dfs = []
    num_blocks = -(-total_bytes // settings.block_bytes)
    for block_id in range(num_blocks):
        if rows := items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow():
            match_dfs.append(
                write_through(
                    _BenchmarkSearch(
                        ItemBlock(rows, vocabulary), space, settings
                    ).through(corpus)
                )
            )
    return reduce(DataFrame.unionByName, match_dfs)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and the match evidence to each document.

    The evidence is the maximum ``lcs_share`` and whether any item was retrieved ``by_cosine``. Both are null for
    documents without a match.
    """
    join_key = unique_column_name(documents, "text_hash")
    evidence_df = (
        find_benchmark_items(documents, benchmark, settings)
        .groupBy(col("text_hash").alias(join_key))
        .agg(
            sort_array(collect_set("item_id")), F.max("lcs_share"), bool_or("by_cosine")
        )
        .toDF(join_key, "item_ids", "lcs_share", "by_cosine")
    )
    keyed_df = documents.drop("contaminated", *evidence_df.columns).withColumn(
        join_key, xxhash64("text")
    )
    result_columns = {
        "contaminated": col("lcs_share").isNotNull(),
        "item_ids": coalesce("item_ids", array()),
    }
    return (
        keyed_df.join(write_through(evidence_df), join_key, "left")
        .drop(join_key)
        .withColumns(result_columns)
    )


def lcs_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, computed bit-parallel over ``item`` (Hyyrö, 2004)."""
    position_masks = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word in text:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


class _BenchmarkSearch:
    """Searches a corpus for one block of benchmark items. Built once on the driver and serialized with the tasks."""

    def __init__(self, items: ItemBlock, space: LatentSpace, settings: RetrievalConfig):
        self._items = items
        self._space = space
        self._settings = settings
        items_with_answers = (
            np.append(items.whole.text(item), items.answers.text(item))
            for item in range(len(items.ids))
        )
        self._telling = np.array(
            [
                space.chance_of(words) < _MAX_CHANCE_PROBABILITY
                for words in items_with_answers
            ]
        )
        if ignored_ids := [items.ids[item] for item in np.flatnonzero(~self._telling)]:
            logger.warning(
                "any text could hold these benchmark items by chance, so none counts: %s",
                ignored_ids,
            )
        self._cosines = CosineIndex(
            items.own, space, settings.min_cosine, settings.min_overlap, settings.probes
        )
        self._runs = NgramIndex(
            items.whole, items.own, self._telling, settings.run_words
        )

    def through(self, corpus: DataFrame) -> DataFrame:
        schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "terms", SLICE_BYTES):
                matches = self._confirmed(
                    Passages(batch["terms"], self._items.own.terms)
                )
                rows = [
                    (
                        batch["doc_id"][row].as_py(),
                        batch["text_hash"][row].as_py(),
                        self._items.ids[item],
                        *evidence,
                    )
                    for (row, item), evidence in matches.items()
                ]
                if rows:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

        return corpus.mapInArrow(search_batches, _MATCHES_SCHEMA)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float, bool]]:
        """Yield each candidate's corpus passage, item, cosine similarity and whether the cosine index retrieved it."""
        unit_vectors = self._space.directions(passages)
        num_queries = len(self._items.own)

        def encode_pairs(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            return np.concatenate(
                [
                    np.zeros(0, int),
                    *(passage * num_queries + query for passage, query in pairs),
                ]
            )

        cosine_pairs = encode_pairs(self._cosines.close_pairs(passages, unit_vectors))
        pairs = np.union1d(
            cosine_pairs, encode_pairs(self._runs.sharing_pairs(passages))
        )
        for pair, by_cosine in zip(
            pairs.tolist(), np.isin(pairs, cosine_pairs).tolist(), strict=True
        ):
            passage, query = divmod(pair, num_queries)
            cosine = float(unit_vectors[passage] @ self._cosines.directions[query])
            yield passage, int(self._items.own.owners[query]), cosine, by_cosine

    def _confirmed(self, passages: Passages) -> dict[tuple[int, int], tuple]:
        """Verify the candidates and return the evidence with the longest qualifying LCS for each (row, item).

        Ties prefer passages retrieved by cosine similarity, then the earliest passage.
        """
        best_matches, best_scores = {}, {}
        for passage, item, cosine, by_cosine in self._candidates(passages):
            row = int(passages.owners[passage])
            offset = int(passages.offsets[passage])
            if (best_score := best_scores.get((row, item), (0, True))) >= (
                1,
                by_cosine,
            ):
                continue
            answer = self._items.answers.text(item).tolist()
            margin = len(self._items.whole.text(item)) + len(answer)
            context = passages.text(row)[
                max(0, offset - margin) : offset + PASSAGE_WORDS + margin
            ].tolist()
            answer_found = _contains_sequence(context, answer) if answer else None
            if (
                score := (self._share_found(item, context, answer_found), by_cosine)
            ) > best_score:
                best_scores[row, item] = score
                best_matches[row, item] = (
                    offset,
                    round(cosine, 3),
                    by_cosine,
                    score[0],
                    bool(answer_found),
                )
        return best_matches

    def _share_found(
        self, item: int, text: list[int], answer_found: bool | None
    ) -> float:
        """Return the fraction of the item's non-template words found in order in the text, or 0 if it is no match."""
        if not (
            words := [word for word in self._items.own.text(item).tolist() if word]
        ):
            all_words = self._items.whole.text(item).tolist()
            return float(
                self._telling[item]
                and answer_found is not False
                and _contains_sequence(text, all_words)
            )
        settings = self._settings
        lcs_len = lcs_length(words, text)
        allow_paraphrase = (
            self._beyond_chance(words, text, lcs_len)
            if answer_found is None
            else answer_found
        )
        meets_threshold = lcs_len / len(words) >= (
            settings.paraphrase_share if allow_paraphrase else settings.copy_share
        )
        if meets_threshold or (
            lcs_len >= settings.copy_run_words
            and self._longest_run(words, text) >= settings.copy_run_words
        ):
            return lcs_len / len(words)
        return 0.0

    def _beyond_chance(self, words: list[int], text: list[int], lcs_len: int) -> bool:
        """Return whether an LCS of ``lcs_len`` words qualifies as a paraphrase of an item that has no answer."""
        settings = self._settings
        if lcs_len / len(words) < settings.paraphrase_share:
            return False
        if lcs_len >= settings.copy_run_words:
            return True
        weights = self._space.weights[words]
        window_size = 2 * len(words)
        for start in range(max(1, len(text) - window_size + 1)):
            window = text[start : start + window_size]
            if (window_lcs_len := lcs_length(words, window)) / len(
                words
            ) >= settings.paraphrase_share:
                matched_weight = weights[[word in window for word in words]].sum()
                if (
                    window_lcs_len >= settings.run_words
                    or matched_weight >= settings.paraphrase_share * weights.sum()
                ):
                    return True
        return False

    def _longest_run(self, words: list[int], text: list[int]) -> float:
        """Return the length of the longest common run of consecutive words, weighting each term by its size."""
        positions, run_lengths, longest = {}, {}, 0
        for position, word in enumerate(words):
            positions.setdefault(word, []).append(position)
        for word, size in zip(text, self._items.sizes[text].tolist(), strict=True):
            run_lengths = {
                position: run_lengths.get(position - 1, 0) + size
                for position in positions.get(word, ())
            }
            longest = max([longest, *run_lengths.values()])
        return longest


def _contains_sequence(text: list[int], words: list[int]) -> bool:
    return bool(words) and any(
        text[start : start + len(words)] == words for start in range(len(text))
    )
