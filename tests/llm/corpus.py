"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import make_df

_SYLLABLES = (
    "ba be co da el fi go ha in jo ka lu mé ne or pa qui ro sü ta um ve wi ñe".split()
)
_COMMON_WORDS = "the of and to a in is it".split()

# Names that collide with the operators' temporary columns, plus some that require quoting.
CLASHING_COLUMNS = """
    row order block position key count carried input_0 host_key boilerplate lines text_hash attempts found terms
    row_key copy_number fingerprint label document _route a.b tick`ed
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, with about 25% stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\n\nA line\r\n\nA line\r\n  \nA line\n",
    "no\xa0break\u3000spaces \u2028 here\x00and\x1fcontrols\x85 too",
    "ÀÉÎ İstanbul ǅ ΟΔΟΣ straße e\u0301 \u0301x 中文没有空格 😀👍🏽",
    "#1 *a* $5 & <b> | 100% it's <|endoftext|> '",
    "x" * 5000,
    "again and " * 400,
    random_text(0, 30_000),
]


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with all edge-case texts, extreme and null IDs, and duplicate rows and IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    shared_text = random_text(1, 80)
    return [
        *rows,
        (-(2**63), shared_text),
        (2**63 - 2, shared_text),
        (None, shared_text),
        (None, None),
        rows[4],
        (3, random_text(2, 70)),
    ]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``source`` and ``lang``."""
    return make_df(
        spark, "doc_id bigint, text string, source string, lang string", rows
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that an operator's collected output preserves the columns added by :func:`with_clashing_columns`."""
    assert rows
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def read_sample_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Read a sample table into a mapping from ID to text."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(
        zip(table.column(0).to_pylist(), table["text"].to_pylist(), strict=True)
    )
