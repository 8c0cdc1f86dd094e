"""Aggregate each manager's direct and indirect reports in a hierarchy that may contain cycles.

The transitive closure of (manager, subordinate) pairs is never built. Employees are first aggregated
by direct manager. Team totals are then rolled up by pointer doubling, which keeps one row per manager
and takes a number of iterations logarithmic in the length of the longest reporting chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewgauge.functions.scores import HIGH
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.scoring import FLIGHT_BAND, with_flight_risk
from crewgauge.operators.versions import latest_versions
from crewgauge.rules import DEFAULT_RULES, FlightRules
from crewgauge.schema import EMPLOYEE_ID

MANAGER = "manager_id"
_ALL_REPORTS = "all_reports"


def reporting_lines(employees_df: DataFrame) -> DataFrame:
    """Return each employee's current manager, excluding null managers and self-references."""
    return latest_versions(employees_df, [MANAGER]).filter(
        F.col(MANAGER) != F.col(EMPLOYEE_ID)
    )


def flight_risk_by_manager(
    df: DataFrame, employees_df: DataFrame, rules: FlightRules = DEFAULT_RULES.flight
) -> DataFrame:
    """Count each manager's direct and indirect reports that appear in ``df``, and those at high flight risk."""
    flags_df = (
        with_flight_risk(df, rules)
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.lit(1).alias("scored_reports"),
            F.max((F.col(FLIGHT_BAND) == HIGH).cast("int")).alias("high_risk_reports"),
        )
    )
    count_cols = ["scored_reports", "high_risk_reports"]
    return roll_up_hierarchy(
        reporting_lines(employees_df)
        .join(flags_df, EMPLOYEE_ID, "left")
        .fillna(0, count_cols),
        count_cols,
    )


def roll_up_hierarchy(
    edges_df: DataFrame, measures: Sequence[str] = (), arc_length: int = 100_000
) -> DataFrame:
    """Compute each manager's ``direct_reports``, ``all_reports``, ``depth`` and sums of ``measures`` over all reports.

    ``edges_df`` is the output of ``reporting_lines`` with non-null measures per employee. In a cycle, each
    member counts all other members once and is excluded from their own totals.
    """
    sum_cols = [_ALL_REPORTS, *measures]
    edges_df = materialize(
        edges_df.select(EMPLOYEE_ID, MANAGER, F.lit(1).alias(_ALL_REPORTS), *measures)
    ).frame
    teams_df = edges_df.groupBy(MANAGER).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    parent_edges_df = edges_df.select(EMPLOYEE_ID, MANAGER, F.struct(*sum_cols)).toDF(
        MANAGER, "boss", "own"
    )
    initial_state = {
        "above": F.col("boss"),
        "depth": F.lit(1),
        "leader": F.col(MANAGER),
        "to_leader": F.lit(0),
    }
    managers = materialize(
        teams_df.join(parent_edges_df, MANAGER, "left").withColumns(initial_state)
    )

    rollup_df = _roll_up_by_pointer_doubling(managers, sum_cols)
    tree_nodes_df = rollup_df.filter("NOT on_circle").select(
        MANAGER, "depth", *sum_cols
    )
    tree_nodes_df = tree_nodes_df.join(
        managers.frame.select(
            MANAGER, "boss", F.col(_ALL_REPORTS).alias("direct_reports")
        ),
        MANAGER,
    )
    cycle_nodes_df = rollup_df.filter("on_circle").select(
        MANAGER, "leader", "to_leader"
    )
    cycle_nodes_df = cycle_nodes_df.join(managers.frame.drop(*initial_state), MANAGER)
    output_cols = [
        MANAGER,
        "direct_reports",
        _ALL_REPORTS,
        F.col("depth").cast("int"),
        *measures,
    ]
    cycle_totals_df = _roll_up_cycles(
        cycle_nodes_df, tree_nodes_df, sum_cols, arc_length
    )
    return tree_nodes_df.select(*output_cols).unionByName(
        cycle_totals_df.select(*output_cols)
    )


def _roll_up_by_pointer_doubling(
    managers: Stored, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum the team totals in each manager's subtree and detect managers that are part of a cycle.

    Before the iteration with stride s, each manager has the totals of teams fewer than s levels below,
    and ``above`` points to the ancestor s levels up. The iteration propagates those totals to that
    ancestor and doubles the stride. A tree node is final once no pointer targets it. Nodes that are
    always targeted are in a cycle, where totals are counted repeatedly and are invalid. For these nodes,
    the useful output is the cycle's minimum ID (``leader``) and their distance to it.
    """
    state = managers
    stride = 1
    prev_reached = managers.rows
    while True:
        ancestors = state.select(
            above=MANAGER,
            next_above="above",
            next_leader="leader",
            next_to_leader="to_leader",
        )
        has_new_leader = F.col("next_leader") < F.col("leader")
        advanced_df = join_lookup(state.frame, ancestors, ["above"]).select(
            MANAGER,
            *sum_cols,
            "depth",
            F.col("next_above").alias("above"),
            F.least("leader", "next_leader").alias("leader"),
            F.when(has_new_leader, F.col("next_to_leader") + stride)
            .otherwise(F.col("to_leader"))
            .alias("to_leader"),
            has_new_leader.alias("new_leader"),
        )
        propagated_df = state.frame.filter("above IS NOT NULL").select(
            F.col("above").alias(MANAGER),
            *sum_cols,
            (F.col("depth") + stride).alias("depth"),
        )
        merged_df = (
            advanced_df.unionByName(propagated_df, allowMissingColumns=True)
            .groupBy(MANAGER)
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                *(
                    F.max(name).alias(name)
                    for name in ("depth", "above", "leader", "to_leader", "new_leader")
                ),
                (F.count("*") > 1).alias("on_circle"),
            )
        )
        state = materialize(
            merged_df,
            reached=F.count_if("on_circle"),
            unsettled=F.count_if(F.col("on_circle") & F.col("new_leader")),
        )
        if (
            state.metrics["reached"] in (0, prev_reached)
            and not state.metrics["unsettled"]
        ):
            return state.frame
        stride = 2 * stride
        prev_reached = state.metrics["reached"]


def _roll_up_cycles(
    cycle_nodes_df: DataFrame,
    tree_nodes_df: DataFrame,
    sum_cols: Sequence[str],
    arc_length: int,
) -> DataFrame:
    """Compute each cycle member's totals over the cycle and its subtrees, excluding the member's own values.

    A member's ``reach`` is the maximum distance from any node in its subtrees to the leader. Each cycle is
    split into arcs that are aggregated separately, so a very large cycle is never sorted in a single task.
    """
    subtrees_df = tree_nodes_df.groupBy(F.col("boss").alias(MANAGER)).agg(
        F.struct(
            F.max("depth").alias("depth"),
            *(F.sum(name).alias(name) for name in sum_cols),
        ).alias("branches")
    )
    # One direct report is the member's predecessor in the cycle; any other implies a height of at least 1.
    height = F.coalesce(
        F.col("branches.depth") + 1, (F.col(_ALL_REPORTS) > 1).cast("int")
    )
    position_exprs = {
        "reach": F.col("to_leader") + height,
        "arc": F.floor(F.col("to_leader") / arc_length),
    }
    members_df = materialize(
        cycle_nodes_df.join(subtrees_df, MANAGER, "left").withColumns(position_exprs)
    ).frame

    cycle_window = Window.partitionBy("leader")
    arcs_df = members_df.groupBy("leader", "arc").agg(
        F.count("*").alias("members"),
        F.max("reach").alias("reach"),
        *(
            F.sum(F.col(name) + F.coalesce(f"branches.{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ),
    )
    cycle_stats = F.struct(
        F.max("reach").over(cycle_window).alias("reach"),
        F.max("reach")
        .over(_preceding_rows_window(cycle_window, "arc"))
        .alias("reach_of_nearer_arcs"),
        *(
            F.sum(name).over(cycle_window).alias(name)
            for name in ("members", *sum_cols)
        ),
    )
    # Paths from members closer to the leader must wrap around the cycle to reach this member.
    preceding_reach = F.max("reach").over(
        _preceding_rows_window(Window.partitionBy("leader", "arc"), "to_leader")
    )
    wraparound_reach = F.greatest(
        preceding_reach, "circle.reach_of_nearer_arcs"
    ) + F.col("circle.members")
    return members_df.join(
        arcs_df.select("leader", "arc", cycle_stats.alias("circle")), ["leader", "arc"]
    ).select(
        MANAGER,
        F.col(_ALL_REPORTS).alias("direct_reports"),
        (F.greatest("circle.reach", wraparound_reach) - F.col("to_leader")).alias(
            "depth"
        ),
        *(
            (F.col("circle")[name] - F.col("own")[name]).alias(name)
            for name in sum_cols
        ),
    )


def _preceding_rows_window(window: WindowSpec, order_col: str) -> WindowSpec:
    return window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
