import itertools
import random
from fractions import Fraction

import pytest

from storekeep.operators import similarity
from storekeep.operators.similarity import find_similar_tables
from tests.build import get_executed_plan, make_df, collect_sorted


def near_duplicate_sets() -> list[set[str]]:
    """Generate near-duplicate column name sets, starting at one column and spanning several size bands."""
    rng = random.Random(6)
    vocabulary = [f"c{n}" for n in range(190)]
    column_sets = []
    for width in (1, 2, 3, 4, 5, 9, 13, 16, 31, 33, 38, 40, 41, 45, 60, 65, 130):
        base_names = rng.sample(vocabulary, width)
        for _ in range(8):
            sampled_names = rng.sample(base_names, width - rng.randint(0, width // 5))
            column_sets.append(
                {
                    *sampled_names,
                    *rng.sample(vocabulary, rng.randint(0, width // 5 + 1)),
                }
            )
    return column_sets


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    column_sets = near_duplicate_sets()
    tables_df = make_df(
        spark,
        "catalog_tables",
        [(n, 1, "gp", f"s{n % 7 // 6}", f"t{n}") for n in range(len(column_sets))],
    )
    column_rows = [
        (n, i, name.upper() if n % 2 else name)
        for n, names in enumerate(column_sets)
        for i, name in enumerate(sorted(names))
    ]
    columns_df = make_df(
        spark,
        "catalog_columns",
        column_rows + [(n, -1, "ctid") for n in range(len(column_sets))],
    )
    expected = [
        (a, b, len(names_a & names_b))
        for (a, names_a), (b, names_b) in itertools.combinations(
            enumerate(column_sets), 2
        )
        if a % 7 // 6 == b % 7 // 6
        and Fraction(len(names_a & names_b), len(names_a | names_b)) >= threshold
    ]
    assert (
        collect_sorted(
            find_similar_tables(tables_df, columns_df, threshold),
            "table_id_a",
            "table_id_b",
            "shared_columns",
        )
        == expected
    )


def test_wide_tables_with_small_vocabulary_produce_few_candidates(spark, monkeypatch):
    candidate_dfs = []
    original_verify = similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    rng = random.Random(8)
    column_sets = [rng.sample(range(200), 60) for _ in range(2000)]
    column_sets[1999] = column_sets[0][:50]
    tables_df = make_df(
        spark,
        "catalog_tables",
        [(n, 1, "gp", "s", f"t{n}") for n in range(len(column_sets))],
    )
    columns_df = make_df(
        spark,
        "catalog_columns",
        [
            (n, i, f"c{i}")
            for n, column_ids in enumerate(column_sets)
            for i in column_ids
        ],
    )
    assert collect_sorted(
        find_similar_tables(tables_df, columns_df),
        "table_id_a",
        "table_id_b",
        "shared_columns",
    ) == [(0, 1999, 50)]
    assert candidate_dfs[0].count() < 10


def test_column_names_unique_to_one_table_are_pruned_before_join(spark, monkeypatch):
    join_inputs = []
    original_join = similarity.pairing_join
    monkeypatch.setattr(
        similarity,
        "pairing_join",
        lambda *args: join_inputs.append(args[:2]) or original_join(*args),
    )
    column_sets = [
        ["id", "created", "updated", *(f"own_{n}_{i}" for i in range(7))]
        for n in range(100)
    ]
    column_sets += [[*"abcdefgh", "only_here"], [*"abcdefgh", "only_there"]]
    tables_df = make_df(
        spark,
        "catalog_tables",
        [(n, 1, "gp", "s", f"t{n}") for n in range(len(column_sets))],
    )
    columns_df = make_df(
        spark,
        "catalog_columns",
        [
            (n, *column)
            for n, names in enumerate(column_sets)
            for column in enumerate(names)
        ],
    )
    assert collect_sorted(
        find_similar_tables(tables_df, columns_df),
        "table_id_a",
        "table_id_b",
        "similarity",
    ) == [(100, 101, 0.8)]
    assert sum(signatures_df.count() for signatures_df in join_inputs[0]) < 20


def test_candidate_verification_reuses_column_name_shuffle(
    spark, no_broadcast, monkeypatch
):
    materialized_dfs = []
    original_materialize = similarity.materialize
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    tables_df = make_df(
        spark, "catalog_tables", [(n, 1, "gp", "s", f"t{n}") for n in (4, 5)]
    )
    columns_df = make_df(
        spark, "catalog_columns", [(n, i, f"c{i}") for n in (4, 5) for i in range(n)]
    )
    assert collect_sorted(
        find_similar_tables(tables_df, columns_df), "table_id_a", "table_id_b"
    ) == [(4, 5)]
    assert any(
        "ReusedExchange" in line and "_names#" in line
        for line in get_executed_plan(materialized_dfs[-1]).splitlines()
    )


def test_handles_null_scopes_null_names_and_duplicate_ids(spark):
    names_by_table = {
        1: "abcd",
        2: [*"abcde", None],
        3: "abcd",
        4: "abcde",
        5: "abcde",
        6: [None],
        7: [None],
        8: "",
        9: "",
    }
    scopes = [
        (1, "gp", "s"),
        (2, "gp", "s"),
        (2, "gp", "s"),
        (1, "gp", "t"),
        (5, "gp", "t"),
    ]
    scopes += [(3, None, "s"), (4, None, "s"), (5, "s", None), (None, "gp", "s")]
    scopes += [(n, "gp", "s") for n in (6, 7, 8, 9)]
    tables_df = make_df(
        spark,
        "catalog_tables",
        [(n, 1, platform, schema, None) for n, platform, schema in scopes],
    )
    column_rows = [
        (n, i, name)
        for n, names in names_by_table.items()
        for i, name in enumerate(names)
    ]
    columns_df = make_df(
        spark,
        "catalog_columns",
        [*column_rows, *column_rows[:3], (None, 0, "a"), (1, None, "z")],
    )
    actual = collect_sorted(
        find_similar_tables(tables_df, columns_df),
        "table_id_a",
        "table_id_b",
        "shared_columns",
    )
    assert actual == [(1, 2, 4), (1, 2, 4), (1, 5, 4), (3, 4, 4), (6, 7, 0)]
    assert collect_sorted(find_similar_tables(tables_df, columns_df.limit(0))) == []
