"""Test graph traversals against brute-force results and on long chains and high-degree nodes."""

import itertools
import json
import random
from datetime import datetime

import pytest

from storekeep.operators import graphs, locks
from storekeep.plans.scheduler.projects import flow_job_stages
from tests.build import make_data_dir, make_df, collect_sorted


def all_pairs_distances(edges) -> dict:
    """Return the shortest distance between all connected node pairs using Floyd-Warshall."""
    distances = dict.fromkeys(edges, 1)
    nodes = {node for edge in edges for node in edge}
    for via, start, end in itertools.product(nodes, repeat=3):
        if (start, via) in distances and (via, end) in distances:
            distances[start, end] = min(
                distances.get((start, end), len(nodes)),
                distances[start, via] + distances[via, end],
            )
    return distances


def reference_components(edges) -> list[tuple]:
    reachable = all_pairs_distances(edges)
    components = {
        node: {b for a, b in reachable if a == node and (b, a) in reachable}
        for node, _ in edges
    }
    return sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )


def random_graphs(count: int) -> dict[int, list[tuple]]:
    """Generate seeded random graphs, plus one graph with many small disconnected components."""
    rng = random.Random(4)
    sizes = {g: rng.randint(1, 16) for g in range(count)}
    disconnected = {-1: [(node, node ^ 1) for node in range(12)]}
    return disconnected | {
        g: [(rng.randrange(9), rng.randrange(9)) for _ in range(n)]
        for g, n in sizes.items()
    }


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        (g, source, target, source % 2 == 0)
        for g, graph in random_graphs(200).items()
        for source, target in graph
    ]
    return make_df(
        spark, "g int, source bigint, target bigint, from_origin boolean", rows
    )


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame materialized during a traversal."""
    row_counts = []
    write_through = graphs.write_through

    def write_and_count(df):
        row_counts.append((materialized_df := write_through(df)).count())
        return materialized_df

    monkeypatch.setattr(graphs, "write_through", write_and_count)
    return row_counts


@pytest.fixture
def failing_broadcasts(spark):
    """Make broadcasts fail at execution time; Spark can still plan them."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", 1)
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_distances_match_brute_force(edges):
    expected = [
        (g, start, end, distance)
        for g, graph in random_graphs(200).items()
        for (start, end), distance in all_pairs_distances(graph).items()
        if start != end and start % 2 == 0
    ]
    assert collect_sorted(graphs.shortest_distances(edges, ["g"])) == sorted(expected)


def test_origin_counts_match_brute_force(spark, edges):
    rng = random.Random(9)
    origin_rows = []
    expected = []
    for g, graph in random_graphs(200).items():
        starts = [
            (rng.randrange(150), rng.randrange(9))
            for _ in range(rng.choice([0, 2, 5, 300]))
        ]
        distances = all_pairs_distances(graph) | {(node, node): 0 for node in range(9)}
        origin_rows += [(g, *start) for start in starts]
        for end in range(12):
            if paths := [
                (distances[node, end], origin)
                for origin, node in starts
                if (node, end) in distances
            ]:
                expected.append(
                    (g, end, min(paths)[0], len({origin for _, origin in paths}))
                )
    counts_df = graphs.count_origins(
        edges, make_df(spark, "g int, origin int, node bigint", origin_rows), ["g"]
    )
    assert collect_sorted(counts_df) == expected


def test_count_origins_does_not_materialize_every_origin_node_pair(spark, stored_sizes):
    edges_df = make_df(
        spark, "g int, source int, target int", [(0, 0, node) for node in range(1, 301)]
    )
    origins_df = make_df(
        spark, "g int, origin int, node int", [(0, origin, 0) for origin in range(1280)]
    )
    assert collect_sorted(graphs.count_origins(edges_df, origins_df, ["g"])) == [
        (0, n, min(n, 1), 1280) for n in range(301)
    ]
    assert max(stored_sizes) == 1280 // 64 * 301


def test_cycles_match_brute_force(edges):
    expected = [
        (g, *member)
        for g, graph in random_graphs(200).items()
        for member in reference_components(graph)
    ]
    assert collect_sorted(graphs.find_cyclic_components(edges, ["g"])) == expected


def test_chain_and_cycle_of_200_sessions_need_few_materializations(spark, monkeypatch):
    writes, write_through = [], graphs.write_through
    monkeypatch.setattr(
        graphs, "write_through", lambda df: writes.append(df) or write_through(df)
    )
    ts = datetime(2024, 3, 1)
    table_ids = random.Random(7).sample(range(1000), 200)
    granted = [
        (site, ts, pid, table_ids[pid], "ShareLock", True)
        for site in (1, 2)
        for pid in range(200)
    ]
    waiting = [
        (site, ts, pid, table_ids[pid - 1], "ShareLock", False)
        for site in (1, 2)
        for pid in range(2 - site, 200)
    ]
    samples_df = make_df(spark, "lock_samples", granted + waiting)
    assert collect_sorted(locks.root_blockers(samples_df)) == [(1, ts, 0, 1, 199, 199)]
    assert collect_sorted(locks.deadlock_groups(samples_df)) == [
        (2, ts, pid, 0, 200) for pid in range(200)
    ]
    assert len(writes) < 25


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (locks.deadlock_groups, [(0, 0, 3), (1, 0, 3), (2, 0, 3)]),
        (locks.root_blockers, [(3, 1, 2, 2)]),
    ],
)
def test_lock_wait_traversal_does_not_broadcast(
    spark, failing_broadcasts, search, expected
):
    ts = datetime(2024, 3, 1)
    cycle = {0: 1, 1: 2, 2: 0}
    chain = {4: 3, 5: 4}
    granted = [(1, ts, pid, pid, "ShareLock", True) for pid in range(6)]
    waiting = [
        (1, ts, pid, table_id, "ShareLock", False)
        for pid, table_id in (cycle | chain).items()
    ]
    assert collect_sorted(
        search(make_df(spark, "lock_samples", granted + waiting))
    ) == [(1, ts, *row) for row in expected]


def test_large_graph_traversal_does_not_broadcast(spark, failing_broadcasts):
    edge_rows = [
        (0, 3 * n + hop, 3 * n + hop + 1, hop == 0)
        for n in range(400)
        for hop in (0, 1)
    ]
    distances_df = graphs.shortest_distances(
        make_df(spark, "g int, source int, target int, from_origin boolean", edge_rows),
        ["g"],
    )
    assert collect_sorted(distances_df.groupBy("distance").count()) == [
        (1, 400),
        (2, 400),
    ]


def test_every_origin_reaches_all_nodes_downstream_of_hub(spark):
    edge_rows = [(0, n, 0, True) for n in range(1, 701)] + [
        (0, 0, -n, False) for n in range(1, 701)
    ]
    distances_df = graphs.shortest_distances(
        make_df(spark, "g int, source int, target int, from_origin boolean", edge_rows),
        ["g"],
    )
    assert collect_sorted(distances_df.groupBy("distance").count()) == [
        (1, 700),
        (2, 700 * 700),
    ]


def test_hub_is_not_expanded_until_reached_from_an_origin(spark, stored_sizes):
    edge_rows = [(0, *edge, False) for n in range(1, 301) for edge in [(n, 0), (0, -n)]]
    edge_rows += [
        (0, *edge, False)
        for n in range(1, 31)
        for edge in [(2000 + n, 2000), (2000, 2000 - n)]
    ]
    edge_rows += [(0, 1000, 1001, True), (0, 1001, 2001, False)]
    distances_df = graphs.shortest_distances(
        make_df(spark, "g int, source int, target int, from_origin boolean", edge_rows),
        ["g"],
    )
    assert collect_sorted(distances_df.groupBy("distance").count()) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 30),
    ]
    assert max(stored_sizes) < 2000


@pytest.mark.parametrize(("chains", "stragglers"), [(100, 200), (25_000, 0)])
def test_converged_graphs_are_pruned_regardless_of_active_graph_count(
    spark, stored_sizes, chains, stragglers
):
    edges_df = spark.range(chains + 10_000).selectExpr(
        "id AS g", f"explode(sequence(0, if(id < {chains}, 2, 0))) AS n"
    )
    edges_df = edges_df.selectExpr(
        "g", "n AS source", "n + 1 AS target", "n = 0 AS from_origin"
    )
    distances_df = graphs.shortest_distances(edges_df, ["g"])
    assert collect_sorted(distances_df.groupBy("distance").count()) == [
        (1, chains + 10_000),
        (2, chains),
        (3, chains),
    ]
    assert 0 <= stored_sizes[-1] - 3 * chains <= stragglers


def test_shortest_distances_is_empty_without_origins_or_edges(edges):
    assert (
        collect_sorted(
            graphs.shortest_distances(edges.filter("NOT from_origin"), ["g"])
        )
        == []
    )
    assert collect_sorted(graphs.shortest_distances(edges.limit(0), ["g"])) == []


def test_root_blockers_handles_heavy_contention_on_one_table(spark):
    ts, num_holders = datetime(2024, 3, 1), 5000
    samples_df = make_df(
        spark,
        "lock_samples",
        [
            (1, ts, pid, 7, "ShareLock", pid < num_holders)
            for pid in range(2 * num_holders)
        ],
    )
    assert collect_sorted(locks.root_blockers(samples_df)) == [
        (1, ts, pid, num_holders, num_holders, 1) for pid in range(num_holders)
    ]


def test_job_stages_match_recursive_reference(spark, tmp_path):
    def compute_stage(job, parents, path=()):
        parent_stages = [
            None if job in path else compute_stage(p, parents, (*path, job))
            for p in parents[job]
            if p in parents
        ]
        return None if None in parent_stages else 1 + max(parent_stages, default=0)

    rng = random.Random(5)
    responses = []
    expected = []
    for flow in range(40):
        nodes = [
            {"id": rng.choice("abcdefg"), "in": rng.sample([*"abcdefgh", None], n % 3)}
            for n in range(7)
        ]
        parents = {
            n["id"]: {p for m in nodes if m["id"] == n["id"] for p in m["in"] if p}
            for n in nodes
        }
        expected += [
            (
                str(flow),
                job,
                compute_stage(job, parents),
                len(parents[job] - set(parents)),
            )
            for job in parents
        ]
        # Synthetic responses: an older one, the latest valid one, and a newer truncated one.
        bodies = [
            '{"nodes": [{"id": "old"}]}',
            json.dumps({"nodes": [*nodes, {"in": ["a"]}, None]}),
            '{"nodes": [',
        ]
        for index, body in enumerate(bodies):
            responses.append(
                (
                    flow * 3 + index,
                    1,
                    "graph",
                    "p",
                    str(flow),
                    datetime(2024, 3, 1),
                    200,
                    body,
                )
            )
    stages_df = flow_job_stages(
        spark, make_data_dir(tmp_path, scheduler_replies=responses)
    )
    assert collect_sorted(
        stages_df, "flow_id", "job_id", "stage", "missing_parents"
    ) == sorted(expected)


def test_long_flow_stages_use_few_spark_jobs_and_no_python_udfs(
    spark, tmp_path, capsys
):
    # Synthetic response: a chain with extra edges from its first job, followed by a job that depends on itself.
    nodes = [{"id": str(n), "in": [str(n - 1), *["1"][: n - 1]]} for n in range(1, 41)]
    nodes += [{"id": "loop", "in": ["loop", "40"]}, {"id": "behind", "in": ["loop"]}]
    response = (
        1,
        1,
        "graph",
        "p",
        "f",
        datetime(2024, 3, 1),
        200,
        json.dumps({"nodes": nodes}),
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    stages_df = flow_job_stages(
        spark, make_data_dir(tmp_path, scheduler_replies=[response])
    )
    assert scheduler.numTotalJobs() - jobs_before < 40
    expected = [(str(n), n, int(n == 1)) for n in range(1, 41)] + [
        ("loop", None, 0),
        ("behind", None, 0),
    ]
    assert collect_sorted(stages_df, "job_id", "stage", "missing_parents") == sorted(
        expected
    )
    stages_df.explain()
    assert "Python" not in capsys.readouterr().out
