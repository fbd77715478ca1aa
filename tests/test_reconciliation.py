from storekeep.operators.reconciliation import diff_rows
from tests.build import make_df, collect_sorted


def test_diff_rows_matches_identical_rows_one_to_one(spark):
    schema = "id int, `a.b` string, sign string, x double, tags map<string, int>"
    nan = float("nan")
    common_rows = [(1, None, "x", nan, [("k", 1)]), (2, "a"), (2, "a"), (None, "a")]
    source = [
        *common_rows,
        (1, None, None, 0.0),
        (2, "a"),
        (3, "a", None),
        (4, "a"),
        (4, "b"),
        (None, "b"),
    ]
    replica = [
        *common_rows,
        (1, None, None, -0.0),
        (3, None, "a"),
        (4, "A"),
        (4, "b "),
        (5,),
    ]
    assert collect_sorted(
        diff_rows(
            "t", make_df(spark, schema, source), make_df(spark, schema, replica[::-1])
        )
    ) == [
        ("t", None, 2, 1, 1, 0, None),
        ("t", "2", 3, 2, 1, 0, None),
        ("t", "3", 1, 1, 1, 1, "a.b,sign"),
        ("t", "4", 2, 2, 2, 2, None),
        ("t", "5", 0, 1, 0, 1, None),
    ]
