"""Compare the iterative operators with brute-force implementations on edge cases that are rare in real data."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from crewgauge import ConfigError
from crewgauge.operators.careers import reachable_roles
from crewgauge.operators.clipping import clip_pay_outliers
from crewgauge.operators.hierarchy import roll_up_hierarchy
from crewgauge.operators.lineage import BROADCAST_LIMIT_SETTING
from crewgauge.rules import PayRules
from tests.builders import frame, settings, collect_sorted_rows


def compute_expected_hierarchy_metrics(manager_by_employee):
    report_depths = defaultdict(dict)
    for employee in manager_by_employee:
        manager, depth = manager_by_employee[employee], 1
        while (
            manager is not None
            and manager != employee
            and employee not in report_depths[manager]
        ):
            report_depths[manager][employee] = depth
            manager, depth = manager_by_employee.get(manager), depth + 1
    return sorted(
        (
            manager,
            list(reports.values()).count(1),
            len(reports),
            max(reports.values()),
            sum(reports),
        )
        for manager, reports in report_depths.items()
    )


def generate_random_managers(num_employees, seed):
    rng = random.Random(seed)
    return {
        employee: (employee + rng.randrange(1, num_employees)) % num_employees
        for employee in range(num_employees)
    }


def circle(nodes):
    return dict(zip(nodes, [*nodes[1:], nodes[0]]))


@pytest.mark.parametrize(
    "bosses",
    [
        pytest.param(
            {employee: employee + 1 for employee in range(300)}, id="long chain"
        ),
        pytest.param(
            circle([1, 2]) | circle([3, 4, 5]) | circle([6, 7, 8, 9]), id="bare circles"
        ),
        pytest.param(
            circle(random.Random(0).sample(range(37), 37))
            | {40: 3, 41: 40, 42: 41, 43: 20, 44: 99},
            id="long circle with branches",
        ),
        pytest.param(generate_random_managers(400, seed=1), id="random"),
        pytest.param(
            generate_random_managers(60, seed=2) | dict.fromkeys(range(100, 400), 7),
            id="one huge team",
        ),
    ],
)
def test_hierarchy_rollup_matches_brute_force(spark, bosses):
    edges_df = frame(
        spark, "employee_id long, manager_id long", *bosses.items()
    ).selectExpr("*", "employee_id AS id_sum")
    assert collect_sorted_rows(
        roll_up_hierarchy(edges_df, ["id_sum"], arc_length=5)
    ) == compute_expected_hierarchy_metrics(bosses)


def compute_expected_role_paths(edges):
    paths = {edge: (1, edge[1]) for edge in edges}
    for hops in range(1, len(edges) + 1):
        for (start, via), (_, first_hop) in [
            entry for entry in paths.items() if entry[1][0] == hops
        ]:
            for end in (end for origin, end in edges if origin == via and end != start):
                paths[start, end] = min(
                    paths.get((start, end), (hops + 1, first_hop)),
                    (hops + 1, first_hop),
                )
    return sorted((*pair, *path) for pair, path in paths.items())


@pytest.mark.parametrize(
    "broadcast_limit", ["1000000", "0"], ids=["in tasks", "by joins"]
)
def test_reachable_roles_finds_shortest_paths_and_breaks_ties_by_first_hop(
    spark, broadcast_limit
):
    rng = random.Random(3)
    roles = [f"role {number}" for number in range(25)] + ["Role 1", "Ｚ", "𝐀"]
    chain_edges = {(f"grade {grade}", f"grade {grade + 1}") for grade in range(12)} | {
        ("role 0", "grade 0")
    }
    edges = chain_edges | {tuple(rng.sample(roles, 2)) for _ in range(70)}
    transitions_df = frame(
        spark, "from_role string, to_role string", *edges, *chain_edges
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert collect_sorted_rows(
            reachable_roles(transitions_df)
        ) == compute_expected_role_paths(edges)


def reference_sigma_clip(amounts):
    remaining, iterations = amounts, 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
        inliers = [
            pay
            for pay in remaining
            if not stddev or round(abs(pay - mean) / stddev, 3) < 2.5
        ]
        if len(inliers) == len(remaining):
            return (
                len(amounts),
                len(amounts) - len(remaining),
                iterations,
                mean,
                stddev,
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "amounts_per_task", [10_000, 20, 0], ids=["in tasks", "mixed", "in passes"]
)
def test_task_local_and_distributed_clipping_match_reference(spark, amounts_per_task):
    rng = random.Random(4)
    amounts_by_band = {
        "alone": [5.0],
        "flat after clipping": [0.1] * 30 + [9e9],
        "jump": [*(1e9 + offset for offset in range(30)), -1e13],
        "layers": [
            *(1e9 + offset / 100 for offset in range(15)),
            1e9 + 3,
            1e9 + 400,
            0.0,
        ],
        "normal": [round(rng.gauss(50_000, 4000), 2) for _ in range(500)]
        + [500_000.0, 0.0, 0.0],
        "on the threshold": [0.0] * 25 + [1.0] * 4,
    }
    valid_rows = [
        (band, pay) for band, amounts in amounts_by_band.items() for pay in amounts
    ]
    invalid_rows = [(None, 1.0), ("unpaid", None), ("alone", math.nan)]
    df = frame(
        spark, "pay_band string, compensation_amount double", *valid_rows, *invalid_rows
    )
    clipped = collect_sorted_rows(
        clip_pay_outliers(df, amounts_per_task=amounts_per_task)
    )
    assert [band for band, *_ in clipped] == list(amounts_by_band)
    for band, *stats in clipped:
        assert stats == pytest.approx(
            reference_sigma_clip(amounts_by_band[band]), rel=1e-9, abs=0
        )


def test_clipping_rejects_threshold_that_could_empty_a_band(spark):
    with pytest.raises(ConfigError):
        clip_pay_outliers(spark.range(1), PayRules(high_threshold=1))
