import math
import random
from datetime import datetime

import pytest

from storekeep.functions.times import DAY_MS, HOUR_MS, midnight_ms
from storekeep.models.log_clusters import LogClusters, failed_jobs
from storekeep.models.run_duration import DurationModel, get_runs_with_duration
from storekeep.models.run_failure import FailureModel, get_submission_history
from storekeep.plans.defaults import HOLDOUT_START
from storekeep.plans.runs import learning
from tests.build import make_data_dir, make_df, read_output, collect_sorted


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    """Generate runs with per-flow failure rates and durations, slower night runs and autocorrelated failures."""
    rng, runs = random.Random(9), []
    for flow in range(30):
        failure_rate = rng.choice([0.02, 0.1, 0.4])
        base_duration_ms = rng.lognormvariate(11, 1)
        failed = False
        for step in range(-120, 40):
            submit_ms = midnight_ms(HOLDOUT_START) + step * 9 * HOUR_MS
            failed = rng.random() < failure_rate + 0.3 * failed
            duration_ms = int(
                base_duration_ms
                * rng.lognormvariate(0.5 * (submit_ms % DAY_MS < 6 * HOUR_MS), 0.1)
            )
            runs.append(
                (
                    len(runs),
                    1,
                    "p",
                    f"f{flow}",
                    70 if failed else 50,
                    None,
                    submit_ms,
                    submit_ms + 5,
                    submit_ms + 5 + duration_ms,
                )
            )
    holdout_ms = midnight_ms(HOLDOUT_START) + 1
    edge_cases = [
        ("unseen", 50, None, holdout_ms, holdout_ms, holdout_ms + 9),
        ("f0", None, None, holdout_ms),
        ("f0", 50, None, None, holdout_ms, holdout_ms + 9),
    ]
    return runs + [(-n, 1, "p", *run) for n, run in enumerate(edge_cases, 1)]


def test_failure_model_outperforms_baseline_on_holdout(
    spark, history, tmp_path, out_dir
):
    predictions = collect_sorted(
        learning.run_failure_model(
            spark, make_data_dir(tmp_path, execution_flows=history), out_dir=out_dir
        )
    )
    assert len(predictions) == 30 * 40 + 1 and all(
        0 < row[2] < 1 for row in predictions
    )
    brier_score = sum(
        (probability - failed) ** 2 for _, failed, probability in predictions
    ) / len(predictions)
    metrics = read_output(spark, out_dir, "failure_model_errors").first()
    assert (
        metrics.model_error == pytest.approx(brier_score)
        and brier_score < 0.85 * metrics.baseline_error
    )
    assert (
        FailureModel.load(spark, f"{out_dir}/failure_model").weights["after_failure"]
        > 0.5
    )


def test_submission_history_uses_only_runs_that_ended_before_submission(spark):
    runs = [
        (1, 1, "p", "f", 70, None, 0, 0, 100),
        (2, 1, "p", "f", 50, None, 100, 100, 5 * DAY_MS),
        (3, 1, "p", "f", 50, None, DAY_MS, DAY_MS, 200),
        (4, 1, "p", "f", 30, None, 9 * DAY_MS, -1, -1),
    ]
    actual = collect_sorted(
        get_submission_history(make_df(spark, "execution_flows", runs)),
        "exec_id",
        "previous_failed",
    )
    assert actual == [(1, None), (2, None), (3, True), (4, False)]


def test_duration_model_learns_per_flow_duration_regardless_of_partitioning(
    spark, history, tmp_path, out_dir
):
    predictions = collect_sorted(
        learning.run_duration_model(
            spark, make_data_dir(tmp_path, execution_flows=history), out_dir=out_dir
        )
    )
    log_mae = sum(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    ) / len(predictions)
    metrics = read_output(spark, out_dir, "duration_model_errors").first()
    assert (
        metrics.model_error == pytest.approx(log_mae)
        and log_mae < 0.11 < metrics.baseline_error / 2
    )

    durations_df = get_runs_with_duration(
        make_df(spark, "execution_flows", history[::-1]).repartition(5)
    )
    retrained_model = DurationModel.train(
        durations_df.filter(durations_df.submit_time < midnight_ms(HOLDOUT_START))
    )
    saved_model = DurationModel.load(spark, f"{out_dir}/duration_model")
    assert (retrained_model.weights, collect_sorted(retrained_model.levels)) == (
        saved_model.weights,
        collect_sorted(saved_model.levels),
    )


def test_models_trained_on_empty_history_still_predict(spark):
    runs_df = make_df(spark, "execution_flows", [(1, 1, "p", "f", 50, None, 0, 0, 9)])
    assert (
        FailureModel.train(get_submission_history(runs_df.limit(0)))
        .predict(get_submission_history(runs_df))
        .first()
        .failure_probability
        == 0.5
    )
    assert (
        DurationModel.train(get_runs_with_duration(runs_df.limit(0)))
        .predict(get_runs_with_duration(runs_df))
        .first()
        .predicted_ms
        > 0
    )


def test_log_clusters_separate_causes_and_assign_unseen_logs(spark, tmp_path, out_dir):
    # These logs are synthetic.
    causes = [
        "{at} ERROR - Connection to db{n} timed out\n\tat net.Socket.open(Socket.java:{n})",
        "{at} ERROR - Cannot turn '{word}' into an integer",
        "{at} ERROR - 磁盘空间不足: 剩余 {n} MB",
        "\tat heap.Allocator.grow(Allocator.java:{n})",
    ]
    rng = random.Random(10)
    words = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]

    def make_log_row(exec_id: int) -> tuple:
        templates = ["{at} INFO - Waiting in queue {word}"] * rng.choice(
            [0, 3, 900]
        ) + [causes[exec_id % 4]]
        lines = (
            template.format(
                at="2024-03-01 00:00:00", n=rng.randrange(99), word=rng.choice(words)
            )
            for template in templates
        )
        return exec_id, f"job{exec_id}", datetime(2024, 3, 1), "\n".join(lines)

    runs = [(n, 1, "p", "f", 70) for n in range(300)] + [(300, 1, "p", "f", 50)]
    edge_cases = [
        make_log_row(300),
        make_log_row(301),
        (0, "quiet", datetime(2024, 3, 1), ""),
        (0, "lost", datetime(2024, 3, 1), None),
    ]
    data_dir = make_data_dir(
        tmp_path,
        execution_flows=runs,
        job_logs=[*map(make_log_row, range(200)), *edge_cases],
    )
    train_assignments = collect_sorted(
        learning.log_failure_clusters(spark, data_dir, clusters=8, out_dir=out_dir),
        "exec_id",
        "cluster_id",
    )
    unseen_df = failed_jobs(
        make_df(spark, "job_logs", map(make_log_row, range(200, 300))),
        make_df(spark, "execution_flows", runs),
    )
    new_assignments = collect_sorted(
        LogClusters.load(spark, f"{out_dir}/log_clusters").assign(unseen_df),
        "exec_id",
        "cluster_id",
    )

    assert [exec_id for exec_id, _ in train_assignments + new_assignments] == list(
        range(300)
    )
    cluster_cause_pairs = {
        (cluster, exec_id % 4)
        for exec_id, cluster in train_assignments + new_assignments
    }
    assert (
        len(cluster_cause_pairs)
        == len({cluster for cluster, _ in cluster_cause_pairs})
        == len(causes)
    )

    outlier_logs_df = make_df(
        spark,
        "job_logs",
        [
            (
                0,
                "j",
                datetime(2024, 3, 1),
                "2024-03-01 00:00:00 ERROR - Licence has lapsed",
            )
        ],
    )
    outlier_jobs_df = failed_jobs(
        outlier_logs_df, make_df(spark, "execution_flows", runs)
    )
    new_assignments = LogClusters.load(spark, f"{out_dir}/log_clusters").assign(
        outlier_jobs_df
    )
    assert collect_sorted(new_assignments, "outlier", "cluster_id", "cause") == [
        (True, None, "Licence has lapsed")
    ]
