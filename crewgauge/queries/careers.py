"""Internal mobility queries: role recommendations, observed transitions and role reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators import careers
from crewgauge.operators.scoring import mobility_table
from crewgauge.operators.snapshots import filter_latest_month
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    IN_LATEST_MONTH,
    READINESS,
    WITH_CURATED,
)
from crewgauge.sources.extracts import read_workforce


def mobility_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend a next role for each snapshot based on rating and tenure, with a confidence score."""
    return mobility_table(read_workforce(spark, folder))


MOBILITY_RECOMMENDATION_SQL = f"""{WITH_CURATED}
    SELECT employee_id, scored."current_role", tenure_months, performance_rating, recommended_role, mobility_confidence
    FROM scored
"""


def mobility_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the latest month's recommendations by current and recommended role."""
    return careers.recommended_paths(filter_latest_month(read_workforce(spark, folder)))


MOBILITY_PATHWAYS_SQL = f"""{WITH_CURATED}
    SELECT scored."current_role", recommended_role, count(*) AS row_count, count(DISTINCT employee_id) AS employees,
           count(*) / sum(count(*)) OVER (PARTITION BY scored."current_role") AS role_share,
           avg({READINESS}) AS mean_confidence
    FROM scored WHERE {IN_LATEST_MONTH} AND recommended_role IS NOT NULL
    GROUP BY scored."current_role", recommended_role
"""

ROLE_MOVES_SQL = f"""
    SELECT employee_id, snapshot_date AS move_date,
           lag(min(e."current_role")) OVER (PARTITION BY employee_id ORDER BY snapshot_date) AS from_role,
           min(e."current_role") AS to_role
    FROM employee_curated AS e WHERE {KEYS_NOT_NULL} AND e."current_role" IS NOT NULL
    GROUP BY employee_id, snapshot_date QUALIFY from_role <> to_role
"""


def observed_role_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate observed role transitions into weighted edges between roles."""
    return careers.observed_paths(careers.role_moves(read_workforce(spark, folder)))


OBSERVED_ROLE_MOVES_SQL = f"""
    SELECT from_role, to_role, count(*) AS moves, count(DISTINCT employee_id) AS employees,
           min(move_date) AS first_move, max(move_date) AS last_move,
           count(*) / sum(count(*)) OVER (PARTITION BY from_role) AS from_share
    FROM ({ROLE_MOVES_SQL}) GROUP BY from_role, to_role
"""


def career_path_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the roles reachable from each role through observed transitions, and the shortest path to each."""
    return careers.reachable_roles(careers.role_moves(read_workforce(spark, folder)))


CAREER_PATH_REACH_SQL = f"""
    WITH RECURSIVE steps AS (SELECT DISTINCT from_role, to_role FROM ({ROLE_MOVES_SQL})),
    reach (from_role, to_role, min_moves, next_role) USING KEY (from_role, to_role) AS (
        SELECT from_role, to_role, 1, to_role FROM steps
        UNION ALL
        SELECT reach.from_role, steps.to_role, min(reach.min_moves) + 1, min(reach.next_role)
        FROM reach JOIN steps ON steps.from_role = reach.to_role
        ANTI JOIN recurring.reach AS known ON known.from_role = reach.from_role AND known.to_role = steps.to_role
        WHERE steps.to_role <> reach.from_role
        GROUP BY reach.from_role, steps.to_role
    )
    SELECT * FROM reach
"""
