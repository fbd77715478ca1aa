"""SentencePiece encoding and decoding of DataFrames, using a unigram or BPE model file.

The SentencePiece library provides the vocabulary and normalizer. Segmentation uses
:mod:`storekeep.llm.viterbi` and runs once per distinct word in each chunk, unless the word is already in the task's
cache. No shuffle is required.
"""

from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from storekeep.llm.batches import (
    MEGABYTE,
    to_byte_buffer,
    text_or_empty,
    with_computed_columns,
)
from storekeep.llm.tokenizing import encode_by_parts, id_lists
from storekeep.llm.viterbi import Segmenter

WORD_MARK = "▁"

# Encoding uses about 20x the chunk size in memory.
_CHUNK_BYTES = 5 * MEGABYTE
# Holds the distinct words of about four chunks. Including their ids, the cache uses roughly 4x this size.
_WORD_CACHE_BYTES = 3 * MEGABYTE
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def encode_pieces(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` and a ``round_trip`` flag indicating whether decoding reproduces the text.

    Null and empty texts produce no pieces. The round trip fails when encoding is lossy, such as for a literal word
    boundary marker or unknown characters without byte fallback. User-defined symbols are treated as ordinary pieces.
    """
    model = PieceModel(documents.sparkSession, model_file)

    def encode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        pa.default_memory_pool().release_unused()
        ids = model.encode(texts)
        return ids, pc.equal(model.decode(ids), texts)

    input_df = documents.withColumn("piece_ids", text_or_empty()).drop("text")
    return with_computed_columns(
        input_df,
        [col("piece_ids")],
        "piece_ids array<int>, round_trip boolean",
        encode,
        _CHUNK_BYTES,
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a ``text`` column decoded from ``piece_ids``.

    A null array is treated as empty. Control ids produce no text, and null or out-of-range ids decode as the unknown
    piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel(encoded_df.sparkSession, model_file)
    ids = coalesce("piece_ids", array()).cast("array<bigint>")
    return with_computed_columns(
        encoded_df, [ids], "text string", lambda batch: [model.decode(batch)]
    )


class WordCache:
    """LRU cache of piece ids, holding up to ``size`` bytes of words. Misses are sorted and passed to ``segment``."""

    def __init__(
        self, segment: Callable[[pa.Array], pa.ListArray], size: int = _WORD_CACHE_BYTES
    ):
        self._segment, self._size = segment, size
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids for each word and update the cache. ``words`` must be distinct."""
        positions = pc.index_in(self._words, words)
        hits = positions.drop_null().to_numpy()
        is_unused = positions.is_null()
        misses = np.delete(np.arange(len(words)), hits)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        unordered_ids = pa.concat_arrays(
            [self._ids.filter(positions.is_valid()), self._segment(words.take(misses))]
        )
        ids = unordered_ids.take(
            pc.inverse_permutation(pa.array(np.concatenate([hits, misses])))
        )

        words_by_recency = pa.concat_arrays([words, self._words.filter(is_unused)])
        keep_mask = (
            np.cumsum(pc.binary_length(words_by_recency).to_numpy()) <= self._size
        )
        self._words, self._ids = words_by_recency.filter(keep_mask), pa.concat_arrays(
            [ids, self._ids.filter(is_unused)]
        ).filter(keep_mask)
        return ids


class PieceModel:
    """A SentencePiece model that is read once on the driver, broadcast and loaded lazily in each task."""

    def __init__(self, spark: SparkSession, model_file: str | Path):
        self._content = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = (
            self._processor.normalize(text.as_py()) for text in texts.cast(pa.binary())
        )
        data, bounds = to_byte_buffer(pa.array(normalized, pa.large_binary()))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._ends_word[data[:-1], data[1:]]
        return self._one_id_per_unknown_run(
            encode_by_parts(data, bounds, is_word_start, self._recent_words.ids_of)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the dummy prefix space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        offsets = ids.offsets.to_numpy()
        buffers = (
            to_byte_buffer(self._surfaces.take(flat_ids[start:end]))[0]
            for start, end in pairwise(offsets - offsets[0])
        )
        dummy_prefix = (
            " " if self._processor.normalize("a").startswith(WORD_MARK) else ""
        )
        return pa.array(
            (
                str(buffer, "utf-8", "replace").removeprefix(dummy_prefix)
                for buffer in buffers
            ),
            pa.string(),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content.value)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(len(self._processor))))

    @cached_property
    def _special_surfaces(self) -> dict[int, bytes]:
        """The decoded bytes of the byte, unknown and control pieces, keyed by piece id."""
        model, surfaces = self._processor, {}
        for piece_id, piece in enumerate(self._pieces):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes([int(piece.strip("<>"), 16)])
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces[piece_id] = model.decode([piece_id]).encode()
        return surfaces

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = (piece.replace(WORD_MARK, " ").encode() for piece in self._pieces)
        return pa.array(
            list((dict(enumerate(surfaces)) | self._special_surfaces).values()),
            pa.large_binary(),
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Word boundary lookup table: true for a byte pair if the second starts a character and no piece contains the pair.

        This holds before a word boundary marker, and usually at punctuation and line breaks.
        """
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, _CONTINUATION_BYTES] = False
        regular_pieces = (
            piece
            for piece_id, piece in enumerate(self._pieces)
            if piece_id not in self._special_surfaces
        )
        for pair in {
            pair for piece in regular_pieces for pair in pairwise(piece.encode())
        }:
            is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _segmenter(self) -> Segmenter:
        model = self._processor
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(self._pieces)
            if piece_id not in self._special_surfaces
        }
        byte_ids = {
            surface[0]: piece_id
            for piece_id, surface in self._special_surfaces.items()
            if model.is_byte(piece_id)
        }

        def encode_piece(piece: str) -> list[int]:
            if piece in vocab:
                return [vocab[piece]]
            return (
                [byte_ids[byte] for byte in piece.encode()]
                if byte_ids
                else [model.unk_id()]
            )

        return Segmenter(
            {piece: model.get_score(piece_id) for piece, piece_id in vocab.items()},
            _is_bpe(model),
            encode_piece,
        )

    @cached_property
    def _recent_words(self) -> WordCache:
        return WordCache(partial(id_lists, encode=self._segmenter.segment))

    def _one_id_per_unknown_run(self, ids: pa.ListArray) -> pa.ListArray:
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        unk_indices = np.flatnonzero(flat_ids == self._processor.unk_id())
        drop_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(drop_indices, offsets),
            np.delete(flat_ids, drop_indices),
        )


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect BPE by trying n-best encoding, which is unigram-only. The library does not expose the model type."""
    try:
        return not model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
