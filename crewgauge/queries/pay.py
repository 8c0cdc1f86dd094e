"""Compensation queries by peer group: anomalies, pay ranges and pay equity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.config import load_scenarios
from crewgauge.functions.dates import snapshot_month
from crewgauge.operators import pay
from crewgauge.operators.clipping import clip_pay_outliers
from crewgauge.operators.equity import gender_pay_gaps
from crewgauge.operators.snapshots import filter_latest_month
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    IN_LATEST_MONTH,
    WITH_CURATED,
    score_band,
    rounded,
)
from crewgauge.schema import DATE, SNAPSHOT_MONTH, SNAPSHOT_KEY
from crewgauge.sources.extracts import EMPLOYEE_DIM, read_extract, read_workforce


def compensation_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each snapshot's compensation z-score within its pay band and flag outliers."""
    workforce_df = read_workforce(spark, folder)
    return pay.anomaly_table(
        workforce_df, norms=pay.materialize_band_stats(workforce_df)
    )


COMPENSATION_ANOMALY_SQL = f"""{WITH_CURATED}
    SELECT employee_id, pay_band, compensation_amount, band_avg_comp, band_std_comp, z_score,
           anomaly_score, anomaly_flag
    FROM scored
"""


def pay_band_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and population standard deviation of pay per band, the baseline for anomaly scores."""
    return pay.band_statistics(read_workforce(spark, folder))


PAY_BAND_STATS_SQL = f"{WITH_CURATED} SELECT * FROM bands"


def compensation_custom_peers(
    spark: SparkSession, folder: str, scenario_file: str | None = None
) -> DataFrame:
    """Score anomalies under the ``custom`` scenario, within pay band and month so that raises cannot mask them."""
    rules = load_scenarios(scenario_file)["custom"].pay
    workforce_df = read_workforce(spark, folder).select(
        *SNAPSHOT_KEY, *rules.inputs, snapshot_month()
    )
    scored_df = pay.with_peer_anomaly(
        workforce_df, [rules.pay_band_col, SNAPSHOT_MONTH], rules
    )
    peer_stat_cols = ("peer_rows", "peer_avg_comp", "peer_std_comp")
    return scored_df.select(
        *SNAPSHOT_KEY,
        *rules.inputs,
        *peer_stat_cols,
        pay.ANOMALY_SCORE,
        pay.ANOMALY_FLAG,
    )


COMPENSATION_CUSTOM_PEERS_SQL = f"""{WITH_CURATED}, compared AS (
        SELECT employee_id, snapshot_date, pay_band, compensation_amount, count(*) OVER peers AS peer_rows,
               avg(compensation_amount) OVER peers AS peer_avg_comp,
               if(count(DISTINCT compensation_amount) OVER peers = 1, 0, stddev_pop(compensation_amount) OVER peers)
                   AS peer_std_comp
        FROM workforce WHERE pay_band IS NOT NULL AND snapshot_date IS NOT NULL AND compensation_amount IS NOT NULL
        WINDOW peers AS (PARTITION BY pay_band, snapshot_month)
    )
    SELECT *, {rounded("if(peer_std_comp > 0, abs(compensation_amount - peer_avg_comp) / peer_std_comp, 0)", 3)}
                  AS anomaly_score,
           {score_band("anomaly_score", 3, 2)} AS anomaly_flag
    FROM compared
"""


def pay_outliers_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pay band statistics after iteratively removing outliers until none remain (sigma clipping)."""
    return clip_pay_outliers(read_workforce(spark, folder))


PAY_OUTLIERS_CLIPPED_SQL = f"""
    WITH RECURSIVE paid AS (
        SELECT pay_band, compensation_amount::DOUBLE AS pay FROM employee_curated
        WHERE pay_band IS NOT NULL AND compensation_amount IS NOT NULL
    ), steps AS (
        SELECT pay_band, 0 AS step, count(*) AS kept, avg(pay) AS mean,
               if(min(pay) = max(pay), 0, stddev_pop(pay)) AS deviation, min(pay) AS lowest, max(pay) AS highest
        FROM paid GROUP BY pay_band
        UNION ALL
        SELECT pay_band, step + 1, count(*), avg(pay), if(min(pay) = max(pay), 0, stddev_pop(pay)), min(pay), max(pay)
        FROM steps JOIN paid USING (pay_band)
        WHERE pay BETWEEN lowest AND highest
          AND {rounded("if(deviation > 0, least(abs(pay - mean) / deviation, 1e6), 0)", 3)} < 2.5
        GROUP BY pay_band, step, kept HAVING count(*) < kept
    )
    SELECT pay_band, max(kept) AS paid_rows, max(kept) - min(kept) AS outlier_rows, max(step) AS rounds,
           arg_max(mean, step) AS clean_avg_comp, arg_max(deviation, step) AS clean_std_comp,
           max(lowest) AS clean_min_comp, min(highest) AS clean_max_comp
    FROM steps GROUP BY pay_band
"""


def pay_band_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate pay percentiles by band and year."""
    workforce_df = read_workforce(spark, folder).withColumn("pay_year", F.year(DATE))
    return pay.pay_percentiles(workforce_df, ["pay_band", "pay_year"])


def pay_equity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare women's and men's mean and median pay within each band for the latest month."""
    return gender_pay_gaps(
        filter_latest_month(read_workforce(spark, folder)),
        read_extract(spark, folder, EMPLOYEE_DIM),
    )


PAY_EQUITY_GAPS_SQL = f"""
    WITH people AS (
        SELECT employee_id, pay_band, avg(compensation_amount) AS pay FROM employee_curated
        WHERE {IN_LATEST_MONTH} AND pay_band IS NOT NULL AND compensation_amount > 0 GROUP BY ALL
    ), genders AS (
        SELECT employee_id, lower(trim(gender, ' ')) AS stated FROM dim_employee WHERE {KEYS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_date DESC, gender NULLS LAST) = 1
    )
    SELECT pay_band, count(*) FILTER (stated = 'female') AS women, count(*) FILTER (stated = 'male') AS men,
           avg(pay) FILTER (stated = 'female') AS mean_pay_women, avg(pay) FILTER (stated = 'male') AS mean_pay_men,
           median(pay) FILTER (stated = 'female') AS median_pay_women,
           median(pay) FILTER (stated = 'male') AS median_pay_men,
           mean_pay_women / mean_pay_men AS mean_ratio, median_pay_women / median_pay_men AS median_ratio
    FROM people JOIN genders USING (employee_id) WHERE stated IN ('female', 'male') GROUP BY pay_band
"""
