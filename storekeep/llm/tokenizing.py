"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeated. Texts are therefore split at boundaries that no token can span, each distinct part
is encoded once, and the ids are reassembled with vectorized array operations.
"""

import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from storekeep.llm.batches import MEGABYTE, to_byte_buffer, from_byte_buffer

# The number of distinct words grows sublinearly with text size, so larger chunks save work.
CHUNK_BYTES = 24 * MEGABYTE

_WORD_BATCH_SIZE = 50_000
_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\r"))
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_CLOSING_MARK = np.isin(_BYTES, list(b'.,;:!?)"#$%&*'))
# UTF-8 lead bytes that cannot start whitespace. C2 and E1 to E3 are excluded because they start non-ASCII spaces.
_IS_VISIBLE = np.isin(
    _BYTES, [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_MAYBE_WHITESPACE_PATTERN = b"[%b]*" % re.escape(bytes(_BYTES[~_IS_VISIBLE].tolist()))
# Latin, Greek and Cyrillic letters.
_ALPHABET = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_PROBE_TEXT = " It's 1,234.50,  said Zoë:\tno!\n\nÜber  \n all... (the end).\r\nThe x=y; #tag ΟΔΟΣ слово 中文 é "


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_parts(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode`` on the distinct parts. ``split_mask`` marks part starts."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    parts = from_byte_buffer(data, starts).dictionary_encode()
    token_ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(np.searchsorted(starts, offsets)), token_ids.values
    )


def id_lists(
    words: pa.Array, encode: Callable[[list[str]], Iterable[Sequence[int]]]
) -> pa.ListArray:
    """Apply ``encode`` to all words in batches, to limit the number of Python objects in memory."""
    list_type = pa.list_(pa.int32())
    batches = (
        words.slice(start, _WORD_BATCH_SIZE).to_pylist()
        for start in range(0, len(words), _WORD_BATCH_SIZE)
    )
    return pa.chunked_array(
        [pa.array(encode(batch), list_type) for batch in batches], list_type
    ).combine_chunks()


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The file is read once and broadcast, and each task loads its own tokenizer. A probe text detects vocabularies whose
    tokens span words; these fall back to encoding whole texts instead of parts.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        return (
            self._by_parts(texts)
            if self._parts_agree
            else id_lists(texts, lambda batch: map(self._whole, batch))
        )

    @cached_property
    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Words are already deduplicated, so the model's word cache would only add overhead.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _added(self) -> str:
        """A regex matching the vocabulary's added tokens, longest first, or an empty string if there are none."""
        tokens = sorted(
            (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        return f"(?i:{'|'.join(map(re.escape, reversed(tokens)))})" if tokens else ""

    @cached_property
    def _parts_agree(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _PROBE_TEXT,
            _PROBE_TEXT.strip(),
            *(f"a{token}b {token} c" for token in added_tokens),
        ]
        return self._by_parts(pa.array(probes)).to_pylist() == [
            self._whole(probe) for probe in probes
        ]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """The normalized, pre-tokenized form of a leading space and of each letter that does not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for prefix, character in (
            [("", " "), *(("a", letter) for letter in _ALPHABET)]
            if pre_tokenizer
            else ()
        ):
            text = f"{prefix}{character}a"
            words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            if (
                len(words) == 1
                and words[0][0].startswith(prefix)
                and words[0][0].endswith("a")
            ):
                translation_table[ord(character)] = words[0][0][len(prefix) : -1]
        return translation_table

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_parts(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        split_mask = _part_starts(data, offsets)
        # The library extracts added tokens before handling whitespace, so never split inside or next to one.
        for row in (
            np.flatnonzero(pc.match_substring_regex(texts, self._added))
            if self._added
            else ()
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            for match in re.finditer(
                self._added.encode() + _MAYBE_WHITESPACE_PATTERN,
                data[row_slice].tobytes(),
            ):
                split_mask[row_slice][
                    max(0, match.start() - 1) : match.end() + 1
                ] = False
        return encode_by_parts(
            data, offsets, split_mask, lambda parts: id_lists(parts, self._parts)
        )

    def _parts(self, parts: list[str]) -> list[list[int]]:
        """Encode each part. Plain words go directly to the model, at a fifth of the cost of the full pipeline."""
        translation_table = self._spellings
        tokenize = self._tokenizer.model.tokenize
        is_plain_word = (set(map(chr, translation_table)) - {" "}).issuperset
        prefix = " " if ord(" ") in translation_table else ""
        return [
            (
                [token.id for token in tokenize(part.translate(translation_table))]
                if (word := part.removeprefix(prefix)) and is_plain_word(word)
                else self._whole(part)
            )
            for part in parts
        ]


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a part.

    Splits before the last whitespace byte preceding a word, after that byte unless it is a space, and between a word
    and its trailing punctuation.
    """
    is_last_whitespace = _IS_WHITESPACE[data]
    is_last_whitespace[:-1] &= _IS_VISIBLE[data[1:]]
    is_last_whitespace[offsets[offsets > 0] - 1] = False
    split_mask = is_last_whitespace.copy()
    split_mask[1:] |= is_last_whitespace[:-1] & (data[:-1] != ord(" "))
    punctuation_offsets = np.flatnonzero(_IS_CLOSING_MARK[data])
    split_mask[punctuation_offsets] |= _IS_LETTER[data[punctuation_offsets - 1]]
    return split_mask
