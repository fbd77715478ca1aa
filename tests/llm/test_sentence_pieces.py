import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from storekeep.llm import jobs
from storekeep.llm.sentence_pieces import (
    PieceModel,
    WordCache,
    decode_pieces,
    encode_pieces,
)
from storekeep.llm.tokenizing import tokenizer_path
from storekeep.llm.viterbi import Segmenter
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_rows,
    read_sample_texts,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aeT ▁\n\r\t.1é中😀\x00",
    "   ",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "====",
    ");\r",
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def write_unigram_model(path, scores):
    """Write a unigram model of synthetic pieces directly in the protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(
            [
                *pieces,
                encode_field(2, b"\x18\x01"),
                encode_field(3, encode_field(1, b"identity")),
            ]
        )
    )
    return path


def test_segmenter_prefers_highest_total_score_over_longest_match():
    segmenter = Segmenter(
        {"a": -2, "ab": -1, "bcd": -2, "c": -3, "d": -3}, False, lambda piece: [piece]
    )
    assert list(segmenter.segment(["", "abc", "abcd", "abx"])) == [
        [],
        ["ab", "c"],
        ["a", "bcd"],
        ["ab", "x"],
    ]


def test_segmenter_scores_each_trie_node_once():
    words = sorted(f"▁inter{suffix}" for suffix in ("nal", "net", "nets", "val", ""))
    segmenter = Segmenter({"in": -1}, False, lambda piece: [piece])
    list(segmenter.segment(words))
    cache_info = segmenter._advance.cache_info()
    assert cache_info.hits + cache_info.misses == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_word_cache_resegments_only_after_eviction():
    segmented_batches = []

    def encode_words(words):
        segmented_batches.append(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in segmented_batches[-1]],
            pa.list_(pa.int32()),
        )

    cache = WordCache(encode_words, size=6)
    for words in (
        ["bb", "aa"],
        ["cc", "aa"],
        [],
        ["dd", "aa"],
        ["cc", "bb"],
        ["far too long"],
        ["far too long"],
    ):
        assert cache.ids_of(pa.array(words, pa.large_string())).to_pylist() == [
            list(w.encode()) for w in words
        ]
    assert segmented_batches == [
        ["aa", "bb"],
        ["cc"],
        [],
        ["dd"],
        ["bb"],
        ["far too long"],
        ["far too long"],
    ]


def test_bpe_encode_and_decode_match_sentencepiece(spark, model_file, library):
    model = PieceModel(spark, model_file)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
            ).map("".join),
            max_size=6,
        )
    )
    def assert_matches_library(texts):
        ids = model.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert model.decode(ids).to_pylist() == [
            library.decode(library.encode(text)) or "" for text in texts
        ]

    assert_matches_library()


def test_unigram_encode_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = [
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 4 + 1))
            for n in range(80)
        ),
    ]
    path = write_unigram_model(
        tmp_path / "unigram.model",
        {piece: -rng.randrange(4, 40) / 4 for piece in pieces},
    )
    texts = [
        "".join(rng.choices("aaabbbcc z", k=rng.randrange(40))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel(spark, path).encode(pa.array(texts)).to_pylist() == expected


def test_piece_can_span_word_boundaries(spark, tmp_path):
    path = write_unigram_model(
        tmp_path / "spanning.model", {"▁": -1, "a": -1, "a▁a": -1}
    )
    assert PieceModel(spark, path).encode(pa.array(["a a"])).to_pylist() == [[1, 3]]


def test_edge_case_rows_round_trip(spark, model_file, library):
    input_df = with_clashing_columns(
        make_documents_df(spark, [*edge_case_rows(), (99, "a▁b")])
    )
    rows = decode_pieces(
        encode_pieces(input_df.withColumn("original", input_df.text), model_file),
        model_file,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*((doc_id, text or "") for doc_id, text in edge_case_rows()), (99, "a b")]
    )
    assert all(row.piece_ids == library.encode(row.original or "") for row in rows)
    assert [row.doc_id for row in rows if not row.round_trip] == [99]
    assert_clashing_columns_preserved(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, model_file, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None],
        [word_id, -1],
        [word_id, 10**6],
    ]
    decoded_df = decode_pieces(
        make_df(spark, "n int, piece_ids array<int>", enumerate(id_lists)), model_file
    )
    assert [text for _, text in collect_sorted(decoded_df, "n", "text")] == [
        "",
        "",
        "word",
        "word�",
        *["word ⁇ "] * 3,
    ]


def test_handles_empty_input(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_job_matches_sentencepiece(spark, sample_dir, library):
    texts = read_sample_texts(sample_dir)
    actual = collect_sorted(
        jobs.encode_documents(spark, sample_dir), "doc_id", "piece_ids", "round_trip"
    )
    assert actual == [
        (doc_id, library.encode(texts[doc_id]), True) for doc_id in sorted(texts)
    ]
