"""Employee movement into, out of and between business units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import snapshot_month
from crewgauge.operators.lineage import materialize
from crewgauge.operators.skew import aggregate_by_key_and_period
from crewgauge.operators.snapshots import drop_nulls, drop_null_keys
from crewgauge.schema import EMPLOYEE_ID, SNAPSHOT_MONTH, BUSINESS_UNIT


def unit_flows(df: DataFrame) -> DataFrame:
    """Count employee transitions between units from each month to the next month present in the table.

    An employee with several units in one month is assigned the one that sorts first. The output columns are
    ``snapshot_month``, ``next_month`` (null for the latest month), ``business_unit``, ``stays`` (still
    employed), ``next_unit`` and ``people``. The result is small and is the only input the analyses below need.
    """
    employee_window = Window.partitionBy(EMPLOYEE_ID).orderBy(SNAPSHOT_MONTH)
    transitions = (
        aggregate_by_key_and_period(
            drop_null_keys(df).select(EMPLOYEE_ID, snapshot_month(), BUSINESS_UNIT),
            EMPLOYEE_ID,
            SNAPSHOT_MONTH,
            F.min(BUSINESS_UNIT).alias(BUSINESS_UNIT),
        )
        .withColumns(
            {
                "seen_next": F.lead(SNAPSHOT_MONTH).over(employee_window),
                "next_unit": F.lead(BUSINESS_UNIT).over(employee_window),
            }
        )
        .groupBy(SNAPSHOT_MONTH, BUSINESS_UNIT, "seen_next", "next_unit")
        .agg(F.count("*").alias("people"))
    )
    transitions = materialize(transitions).frame
    calendar = (
        transitions.select(SNAPSHOT_MONTH)
        .distinct()
        .withColumn(
            "next_month", F.lead(SNAPSHOT_MONTH).over(Window.orderBy(SNAPSHOT_MONTH))
        )
    )
    is_retained = F.coalesce(F.col("seen_next") == F.col("next_month"), F.lit(False))
    return transitions.join(calendar, SNAPSHOT_MONTH).select(
        SNAPSHOT_MONTH,
        "next_month",
        BUSINESS_UNIT,
        is_retained.alias("stays"),
        F.when(is_retained, F.col("next_unit")).alias("next_unit"),
        "people",
    )


def headcount_bridge(df: DataFrame) -> DataFrame:
    """Reconcile each unit's month-over-month headcount: opening, joiners, transfers, leavers and closing."""
    is_retained = F.col("stays")
    is_transfer = is_retained & ~F.col(BUSINESS_UNIT).eqNullSafe(F.col("next_unit"))

    def build_entry(
        item: str, month_col: str, unit_col: str, condition: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(item).alias("item"),
                F.col(month_col).alias(SNAPSHOT_MONTH),
                F.col(unit_col).alias(BUSINESS_UNIT),
            ),
        )

    line_items = {
        "opening": ("next_month", BUSINESS_UNIT, F.lit(True)),
        "transfers_in": ("next_month", "next_unit", is_transfer),
        "leavers": ("next_month", BUSINESS_UNIT, ~is_retained),
        "transfers_out": ("next_month", BUSINESS_UNIT, is_transfer),
        "closing": (SNAPSHOT_MONTH, BUSINESS_UNIT, F.lit(True)),
    }
    flows = unit_flows(df)
    entries = F.array_compact(
        F.array(*(build_entry(item, *spec) for item, spec in line_items.items()))
    )
    bridge = (
        flows.select("people", F.inline(entries))
        .filter(F.col(SNAPSHOT_MONTH) > flows.select(F.min(SNAPSHOT_MONTH)).scalar())
        .groupBy(SNAPSHOT_MONTH, BUSINESS_UNIT)
        .agg(
            *(
                F.sum(
                    F.when(F.col("item") == item, F.col("people")).otherwise(0)
                ).alias(item)
                for item in line_items
            )
        )
    )
    joiners = F.expr(
        "closing - opening - transfers_in + leavers + transfers_out"
    ).alias("joiners")
    return bridge.select(
        SNAPSHOT_MONTH,
        BUSINESS_UNIT,
        "opening",
        joiners,
        "transfers_in",
        "leavers",
        "transfers_out",
        "closing",
    )


def project_headcount_without_hiring(df: DataFrame, months: int = 12) -> DataFrame:
    """Project monthly headcount per unit with no hiring, using a Markov chain fitted to historical flows.

    A unit with no observed transitions is assumed to retain all of its employees.
    """
    is_consecutive = F.col("next_month") == F.add_months(SNAPSHOT_MONTH, 1)
    totals = materialize(
        unit_flows(drop_nulls(df, BUSINESS_UNIT))
        .groupBy(
            BUSINESS_UNIT, F.when(is_consecutive, F.col("next_unit")).alias("next_unit")
        )
        .agg(
            F.sum(F.when(is_consecutive, F.col("people"))).alias("cases"),
            F.sum(F.when(F.isnull("next_month"), F.col("people")).otherwise(0.0)).alias(
                "today"
            ),
        )
    ).frame
    unit_total = F.sum("cases").over(Window.partitionBy(BUSINESS_UNIT))
    transition_rates = totals.select(
        BUSINESS_UNIT,
        F.when(unit_total.isNull(), F.col(BUSINESS_UNIT))
        .otherwise(F.col("next_unit"))
        .alias("next_unit"),
        F.when(unit_total.isNull(), 1.0)
        .otherwise(F.col("cases") / unit_total)
        .alias("rate"),
    )
    transition_rates = materialize(drop_nulls(transition_rates, "next_unit"))

    current_headcount = totals.groupBy(BUSINESS_UNIT).agg(
        F.lit(0).alias("months_ahead"), F.sum("today").alias("expected_people")
    )
    # Each iteration advances the whole projection by one month and prepends month 0, so the query plan grows only linearly.
    projection = current_headcount
    for _ in range(months):
        next_step = (
            projection.join(transition_rates.hinted, BUSINESS_UNIT)
            .groupBy(
                F.col("next_unit").alias(BUSINESS_UNIT),
                (F.col("months_ahead") + 1).alias("months_ahead"),
            )
            .agg(
                F.sum(F.col("expected_people") * F.col("rate")).alias("expected_people")
            )
        )
        projection = current_headcount.unionByName(next_step)
    month_spine = current_headcount.select(
        BUSINESS_UNIT,
        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_ahead"),
    )
    return month_spine.join(projection, [BUSINESS_UNIT, "months_ahead"], "left").fillna(
        0.0, ["expected_people"]
    )
