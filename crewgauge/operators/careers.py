"""Career paths: role transitions recommended by the mobility rule and those observed in the data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.scoring import NEXT_ROLE
from crewgauge.operators.skew import aggregate_by_key_and_period
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.rules import DEFAULT_RULES, MobilityRules
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_KEY

FROM_ROLE = "from_role"
TO_ROLE = "to_role"
MOVE_DATE = "move_date"

# The date of the employee's last snapshot in the role they left.
HELD_UNTIL = "held_until"

# About one minute of edge traversal in Python.
_MAX_VISITS_PER_TASK = 500_000_000


def recommended_paths(
    df: DataFrame, rules: MobilityRules = DEFAULT_RULES.mobility
) -> DataFrame:
    """Count rows and employees for each pair of current role and recommended role."""
    role_col = rules.current_role_col
    paths = (
        drop_nulls(df, role_col)
        .groupBy(role_col, scores.recommended_role(rules).alias(NEXT_ROLE))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            F.avg(scores.raw_mobility_confidence(rules)).alias("mean_confidence"),
        )
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy(role_col))
    return paths.select(
        role_col,
        NEXT_ROLE,
        "row_count",
        "employees",
        share.alias("role_share"),
        "mean_confidence",
    )


def role_moves(
    df: DataFrame, role_col: str = DEFAULT_RULES.mobility.current_role_col
) -> DataFrame:
    """Return one row per role change between an employee's consecutive snapshots, however far apart.

    If an employee has several roles on one date, the first in code point order is kept. This deduplicates to
    one row per employee and date before the window function, even for a heavily skewed id.
    """
    valid = drop_nulls(df, *SNAPSHOT_KEY, role_col).select(
        *SNAPSHOT_KEY, F.col(role_col).alias(TO_ROLE)
    )
    deduplicated = aggregate_by_key_and_period(
        valid, EMPLOYEE_ID, DATE, F.min(TO_ROLE).alias(TO_ROLE)
    )
    window = Window.partitionBy(EMPLOYEE_ID).orderBy(DATE)
    transitions = deduplicated.select(
        EMPLOYEE_ID,
        F.col(DATE).alias(MOVE_DATE),
        F.lag(TO_ROLE).over(window).alias(FROM_ROLE),
        TO_ROLE,
        F.lag(DATE).over(window).alias(HELD_UNTIL),
    )
    return transitions.filter(F.col(FROM_ROLE) != F.col(TO_ROLE))


def observed_paths(moves: DataFrame) -> DataFrame:
    """Aggregate ``role_moves`` by role pair, including each pair's share of the moves out of its source role."""
    paths = moves.groupBy(FROM_ROLE, TO_ROLE).agg(
        F.count("*").alias("moves"),
        F.count_distinct(EMPLOYEE_ID).alias("employees"),
        F.min(MOVE_DATE).alias("first_move"),
        F.max(MOVE_DATE).alias("last_move"),
    )
    return paths.withColumn(
        "from_share",
        F.col("moves") / F.sum("moves").over(Window.partitionBy(FROM_ROLE)),
    )


def reachable_roles(moves: DataFrame) -> DataFrame:
    """For each role, return every other reachable role with the shortest path length and the first hop.

    Moves are deduplicated into edges, so the search scales with the role graph, not the workforce size.
    A graph within the broadcast limit is broadcast, and the source roles are partitioned across tasks.
    Iterative joins are used if the graph is larger, or if roles times edges would make a Python task too slow.
    """
    edges = materialize(
        moves.select(FROM_ROLE, TO_ROLE).distinct(),
        roles=F.approx_count_distinct(FROM_ROLE),
    )
    visits_per_task = (
        edges.metrics["roles"]
        * edges.rows
        / moves.sparkSession.sparkContext.defaultParallelism
    )
    is_small = edges.fits_broadcast and visits_per_task <= _MAX_VISITS_PER_TASK
    return _bfs_in_tasks(edges.frame) if is_small else _bfs_with_joins(edges)


def _bfs_in_tasks(edges: DataFrame) -> DataFrame:
    adjacency = defaultdict(list)
    for origin, destination in sorted(edges.collect()):
        adjacency[origin].append(destination)
    sc = edges.sparkSession.sparkContext
    graph = sc.broadcast(dict(adjacency))
    output_cols = [FROM_ROLE, TO_ROLE, "min_moves", "next_role"]

    def run_bfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (role for batch in batches for role in batch[0].to_pylist()):
            # The queue starts sorted by first hop, so ties between shortest paths go to the smallest first hop.
            queue = [(role, 1, role) for role in graph.value[source]]
            visited = {source, *graph.value[source]}
            for role, distance, first_hop in queue:
                unvisited = [
                    neighbor
                    for neighbor in graph.value.get(role, ())
                    if neighbor not in visited
                ]
                visited.update(unvisited)
                queue.extend(
                    (neighbor, distance + 1, first_hop) for neighbor in unvisited
                )
            targets, distances, first_hops = zip(*queue)
            yield pa.record_batch(
                [
                    [source] * len(targets),
                    targets,
                    pa.array(distances, pa.int32()),
                    first_hops,
                ],
                output_cols,
            )

    sources = (
        edges.select(FROM_ROLE).distinct().repartition(sc.defaultParallelism, FROM_ROLE)
    )
    return sources.mapInArrow(
        run_bfs,
        f"{FROM_ROLE} string, {TO_ROLE} string, min_moves int, next_role string",
    )


def _bfs_with_joins(edges: Stored) -> DataFrame:
    """Run a breadth-first search from all roles at once, expanding only the frontier in each iteration."""
    pair_cols = [FROM_ROLE, TO_ROLE]
    adjacency = edges.select(TO_ROLE, via=FROM_ROLE)
    frontier = edges.select(*pair_cols, next_role=TO_ROLE)
    levels = []
    while frontier.rows or not levels:
        levels.append(
            frontier.frame.select(
                *pair_cols, F.lit(len(levels) + 1).alias("min_moves"), "next_role"
            )
        )
        visited = reduce(DataFrame.unionByName, levels)
        expanded = join_lookup(
            frontier.frame.withColumnRenamed(TO_ROLE, "via"),
            adjacency,
            ["via"],
            "inner",
        )
        candidates = expanded.filter(F.col(FROM_ROLE) != F.col(TO_ROLE)).groupBy(
            *pair_cols
        )
        frontier = materialize(
            candidates.agg(F.min("next_role").alias("next_role")).join(
                visited, pair_cols, "left_anti"
            )
        )
    return visited
