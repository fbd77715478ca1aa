"""Test that sketch-based estimates stay within their documented error bounds."""

import math
import random
from datetime import date, timedelta

import pytest

from storekeep.functions.times import DAY_MS
from storekeep.plans.ingest.specs import source_column_profile
from storekeep.plans.runs.trends import active_flows_estimate, run_duration_quantiles
from tests.build import make_data_dir, collect_sorted
from tests.compare import run_duckdb_query


def test_duration_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(7)
    durations_by_flow = {
        f"f{n}": sorted(int(rng.lognormvariate(9, 2)) for _ in range(n))
        for n in (1, 2, 7, 30_000)
    }
    runs = [
        (0, 1, "p", flow, 50, None, 0, 5, 5 + ms)
        for flow, durations in durations_by_flow.items()
        for ms in durations
    ]
    excluded_runs = [
        (0, 1, "p", "f1", status, None, 0, *times)
        for status, *times in [(70, 0, 9), (50, -1, 9), (50, 9, 8), (50, 9)]
    ]
    estimates = collect_sorted(
        run_duration_quantiles(
            spark, make_data_dir(tmp_path, execution_flows=runs + excluded_runs)
        )
    )
    assert len(estimates) == len(durations_by_flow)
    for _, _, flow, count, max_duration, *quantiles in estimates:
        durations = durations_by_flow[flow]
        assert (count, max_duration) == (len(durations), durations[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert (
                durations[max(min_rank, 1) - 1]
                <= estimate
                <= durations[min(max_rank, count) - 1]
            )


def test_active_flows_estimate_over_rolling_seven_day_window(spark, tmp_path):
    rng, days = random.Random(8), (0, 1, 6, 7, 20)
    runs = [
        (
            0,
            1,
            rng.choice("pP"),
            str(rng.randrange(20_000)),
            rng.choice([50, None, 70 if day < 20 else 60]),
        )
        + (None, 0, day * DAY_MS)
        for day in days
        for _ in range(9000)
    ]
    unstarted_runs = [(0, 1, "p", "x", 70, None, 0, -1), (0, 1, "p", "x", 70)]
    estimates = collect_sorted(
        active_flows_estimate(
            spark, make_data_dir(tmp_path, execution_flows=runs + unstarted_runs)
        )
    )
    for day, estimate in zip(days, estimates, strict=True):
        window_runs = [run for run in runs if day - 6 <= run[7] // DAY_MS <= day]
        active, failing = {run[2:4] for run in window_runs}, {
            run[2:4] for run in window_runs if run[4] == 70
        }
        expected_counts = [
            pytest.approx(len(flows), rel=0.03) for flows in (active, failing)
        ]
        assert estimate == (
            1,
            date(1970, 1, 1) + timedelta(day),
            len(window_runs),
            *expected_counts,
        )


def test_source_profile_is_close_to_exact_counts(spark, sample_dir):
    profile = collect_sorted(
        source_column_profile(spark, sample_dir, tables=["orders", "part"])
    )
    assert len(profile) == 12
    for table, column, row_count, null_count, distinct_estimate in profile:
        sql = f"SELECT count(*) AS n, count({column}) AS filled, count(DISTINCT {column}) AS different FROM {table}"
        (exact,) = run_duckdb_query(sample_dir, sql).to_pylist()
        assert (row_count, null_count) == (exact["n"], exact["n"] - exact["filled"])
        assert (
            distinct_estimate == pytest.approx(exact["different"], rel=0.03)
            and distinct_estimate <= exact["filled"]
        )
