"""Predict likely next roles from historical role transitions.

The model is a first-order Markov chain over roles. A title with sparse history backs off to its case and
whitespace variants, and finally to the company's most common destinations. The employee's previous role is
the only individual signal: moves are often reverted quickly, as when a secondment ends or a title is corrected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.operators.careers import FROM_ROLE, HELD_UNTIL, MOVE_DATE, TO_ROLE
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.schema import EMPLOYEE_ID

_RETURN_ROLE = "way_back"


def predict_moves(
    moves: DataFrame, cutoff_date: dt.date, top_k: int = 3, revert_days: int = 62
) -> DataFrame:
    """Return the ``role_moves`` on or after ``cutoff_date`` with ranked predictions ``choice_1``, ``choice_2``, etc.

    Predictions are distinct roles seen in moves before the cutoff, excluding the role being left. They depend
    only on those training moves and on the employee's previous move, if it happened at most ``revert_days``
    before their last snapshot in the role.
    """
    window = Window.partitionBy(EMPLOYEE_ID).orderBy(MOVE_DATE)
    is_recent = F.datediff(HELD_UNTIL, F.lag(MOVE_DATE).over(window)) <= revert_days
    all_moves = materialize(
        moves.withColumn(_RETURN_ROLE, F.when(is_recent, F.lag(FROM_ROLE).over(window)))
    ).frame
    test_df = all_moves.filter(F.col(MOVE_DATE) >= cutoff_date)

    is_revert = F.col(_RETURN_ROLE) == F.col(TO_ROLE)
    transition_counts = materialize(
        all_moves.filter(F.col(MOVE_DATE) < cutoff_date)
        .groupBy(FROM_ROLE, TO_ROLE)
        .agg(
            F.count("*").alias("moves"),
            F.count_if(is_revert).alias("undone"),
            F.count(_RETURN_ROLE).alias("undoable"),
        ),
        undo_rate=F.try_divide(F.sum("undone"), F.sum("undoable")),
    )
    transitions = transition_counts.frame
    revert_rate = transition_counts.metrics["undo_rate"] or 0.0
    known_roles = transitions.select(
        F.explode(F.array(FROM_ROLE, TO_ROLE)).alias(_RETURN_ROLE),
        F.lit(True).alias("known"),
    )
    enriched = join_lookup(
        test_df,
        _rank_destinations(transitions, test_df.select(FROM_ROLE).distinct(), top_k),
        [FROM_ROLE],
    )
    enriched = join_lookup(enriched, known_roles.distinct(), [_RETURN_ROLE])

    options = F.coalesce("options", F.array())
    higher_probs = F.filter(
        options["chance"], lambda prob: prob * (1 - revert_rate) > revert_rate
    )
    return_role = F.when(F.col("known") & F.lit(revert_rate > 0), F.col(_RETURN_ROLE))
    candidates = F.array_compact(
        F.array_insert(options[TO_ROLE], F.size(higher_probs) + 1, return_role)
    )
    ranked = F.array_except(
        F.concat(candidates, _most_common_destinations(transitions, top_k + 1)),
        F.array(FROM_ROLE),
    )
    choice_cols = [
        F.get("ranked", index).alias(f"choice_{index + 1}") for index in range(top_k)
    ]
    return enriched.withColumn("ranked", ranked).select(
        EMPLOYEE_ID, MOVE_DATE, FROM_ROLE, TO_ROLE, *choice_cols
    )


def _rank_destinations(
    transitions: DataFrame, origins: DataFrame, top_k: int
) -> DataFrame:
    """Return each origin's top ``options``, smoothed by one pseudo-count from its normalized title's distribution."""
    title = F.lower(F.trim(FROM_ROLE)).alias("title")
    by_title = transitions.groupBy(title, TO_ROLE).agg(F.sum("moves").alias("moves"))
    title_priors = by_title.withColumn(
        "moves", F.col("moves") / F.sum("moves").over(Window.partitionBy("title"))
    )
    pseudo_counts = origins.select(FROM_ROLE, title).join(title_priors, "title")
    smoothed = (
        pseudo_counts.select(FROM_ROLE, TO_ROLE, "moves")
        .unionByName(transitions.select(FROM_ROLE, TO_ROLE, "moves"))
        .filter(F.col(FROM_ROLE) != F.col(TO_ROLE))
        .groupBy(FROM_ROLE, TO_ROLE)
        .agg(F.sum("moves").alias("moves"))
    )
    origin_window = Window.partitionBy(FROM_ROLE)
    rank = F.row_number().over(origin_window.orderBy(F.desc("moves"), TO_ROLE))
    ranked = smoothed.withColumns(
        {"place": rank, "chance": F.col("moves") / F.sum("moves").over(origin_window)}
    )
    options = F.array_sort(F.collect_list(F.struct("place", TO_ROLE, "chance")))
    return (
        ranked.filter(F.col("place") <= top_k)
        .groupBy(FROM_ROLE)
        .agg(options.alias("options"))
    )


def _most_common_destinations(transitions: DataFrame, top_k: int) -> Column:
    """Return the ``top_k`` destination roles in descending order of frequency, as a scalar subquery."""
    top_roles = (
        transitions.groupBy(TO_ROLE)
        .agg(F.sum("moves").alias("moves"))
        .orderBy(F.desc("moves"), TO_ROLE)
        .limit(top_k)
    )
    return top_roles.select(
        F.array_sort(F.collect_list(F.struct(-F.col("moves"), TO_ROLE)))[TO_ROLE]
    ).scalar()
