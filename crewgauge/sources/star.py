"""Workforce star schema: two monthly fact tables (workforce and pay) and two dimensions (employee and job)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.concurrency import run_concurrently
from crewgauge.errors import ConfigError, InputRejected
from crewgauge.functions.dates import snapshot_month
from crewgauge.functions.names import find_field, quoted
from crewgauge.functions.numeric import as_double, parse_number_sql, stable_sum
from crewgauge.operators.conform import conform
from crewgauge.operators.joins import as_of_join, join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.skew import left_join_skewed, replicate_rows
from crewgauge.operators.snapshots import drop_nulls, first_per_key, drop_null_keys
from crewgauge.operators.versions import daily_versions
from crewgauge.schema import (
    DATE,
    EMPLOYEE_ID,
    SNAPSHOT_MONTH,
    RAW_ATTRIBUTE_NAMES,
    SNAPSHOT_KEY,
    WORKFORCE_COLUMNS,
    ColumnKind,
)
from crewgauge.sources.extracts import (
    EMPLOYEE_DIM,
    JOB_DIM,
    PAY_FACT,
    WORKFORCE_FACT,
    read_extract,
)

STAR_TABLES = (WORKFORCE_FACT, PAY_FACT, EMPLOYEE_DIM, JOB_DIM)

JOB_CODE = "job_code"
_BASE_PAY = "base_pay_amount"
_PAY_GRADE = "supervisory_current_position_pay_grade"

# Raw workforce fact columns in table order, mapped to the kind that determines how each is parsed.
RAW_FACT_COLUMNS: dict[str, ColumnKind] = {
    raw_name.lower(): WORKFORCE_COLUMNS[logical_name]
    for logical_name, raw_name in RAW_ATTRIBUTE_NAMES.items()
} | {JOB_CODE: ColumnKind.KEY}

# Canonical column names for each table.
STAR_COLUMNS = {
    WORKFORCE_FACT: tuple(RAW_FACT_COLUMNS),
    PAY_FACT: (*SNAPSHOT_KEY, "job_level_pay_code", _BASE_PAY, _PAY_GRADE),
    EMPLOYEE_DIM: (
        *SNAPSHOT_KEY,
        "email_address",
        "first_name",
        "last_name",
        "gender",
        "ethnicity",
        "manager_id",
    ),
    JOB_DIM: ("id", "job_profile", "job_function", "job_family", "compensation_grade"),
}

# Per-table mapping from canonical column names to source column names.
StarColumns = Mapping[str, Mapping[str, str]]

# Number of salts in the SQL join. A key is salted if it holds more than 1 / _SQL_SALTS of the pay fact rows.
_SQL_SALTS = 256

# Logical columns for which a joined table takes precedence over the workforce fact.
_OVERRIDE_EXPRS = {
    "job_family": "family_of_job",
    "compensation_amount": f"TRY_CAST({_BASE_PAY} AS DOUBLE)",
    "pay_band": _PAY_GRADE,
}
_SELECT_EXPRS = [
    (
        f"COALESCE({_OVERRIDE_EXPRS[name]}, {name}) AS {name}"
        if name in _OVERRIDE_EXPRS
        else name
    )
    for name in WORKFORCE_COLUMNS
]


class StarSchema(NamedTuple):
    """The four star schema tables, in ``STAR_TABLES`` order."""

    workforce: DataFrame
    pay: DataFrame
    employees: DataFrame
    jobs: DataFrame

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> StarSchema:
        return cls(*(read_extract(spark, folder, name) for name in STAR_TABLES))

    @classmethod
    def from_schema(cls, spark: SparkSession, schema: str) -> StarSchema:
        return cls(*(spark.table(f"{schema}.{name}") for name in STAR_TABLES))

    def mapped(self, column_mappings: StarColumns) -> StarSchema:
        """Return the tables with source columns renamed to their canonical names, matching case-insensitively."""
        validate_star_columns(column_mappings)
        return StarSchema(
            *(
                _rename_columns(df, column_mappings.get(name, {}))
                for name, df in zip(STAR_TABLES, self)
            )
        )


def validate_star_columns(column_mappings: StarColumns) -> None:
    """Raise ``ConfigError`` if a mapping references a table or column that is not in the star schema."""
    for table, mapping in column_mappings.items():
        if table not in STAR_COLUMNS or not isinstance(mapping, Mapping):
            raise ConfigError(
                f"star_columns takes a section for any of {', '.join(STAR_TABLES)}, not {table!r}."
            )
        if unknown_cols := [
            name for name in mapping if name.lower() not in STAR_COLUMNS[table]
        ]:
            raise ConfigError(
                f"{table} has no column {', '.join(unknown_cols)} to map."
            )


def star_join_sql(
    workforce: str = WORKFORCE_FACT,
    pay: str = PAY_FACT,
    employees: str | None = EMPLOYEE_DIM,
    jobs: str = JOB_DIM,
) -> str:
    """Build the SQL that joins the given tables into the logical workforce table.

    The result is equivalent to plain left joins, so duplicate keys cause fan-out. This includes multiple
    versions in the employee dimension, which adds no columns; pass ``employees=None`` to skip that join.

    Adaptive query execution handles skew in the workforce fact, but not on the right side of a left join. The
    employee dimension is therefore aggregated to counts, and hot keys found by sampling the pay fact are salted.
    """
    parse_exprs = [
        f"{parse_number_sql(raw_name) if WORKFORCE_COLUMNS[name] in (ColumnKind.MEASURE, ColumnKind.FLAG) else raw_name} AS {name}"
        for name, raw_name in RAW_ATTRIBUTE_NAMES.items()
    ]
    join_key = f"{EMPLOYEE_ID}, {DATE}"
    select_with_hot_keys = "SELECT *, (SELECT keys FROM hot_pay) AS hot_keys FROM"
    is_hot_key = f"exists(hot_keys, hot -> hot.{EMPLOYEE_ID} = {EMPLOYEE_ID} AND hot.{DATE} = {DATE})"
    # Without the hint, the aggregate would share its shuffle with the join and prevent skew join optimization.
    version_counts_sql = f"SELECT /*+ REBALANCE */ {EMPLOYEE_ID}, count(*) AS versions FROM {employees} GROUP BY ALL"
    return f"""
        WITH probed AS (
            SELECT {join_key} FROM {pay} TABLESAMPLE (1 PERCENT) REPEATABLE (0)
        ), hot_pay AS (
            SELECT collect_list(struct({join_key})) AS keys FROM (
                SELECT {join_key} FROM probed GROUP BY {join_key}
                HAVING (count(*) - 1) * {_SQL_SALTS} > (SELECT count(*) FROM probed)
            )
        ), facts AS (
            SELECT {", ".join(parse_exprs)}, {JOB_CODE}, salts, explode(sequence(0, salts - 1)) AS salt
            FROM (SELECT *, IF({is_hot_key}, {_SQL_SALTS}, 1) AS salts FROM ({select_with_hot_keys} {workforce}))
        ), payroll AS (
            SELECT {join_key}, {_BASE_PAY}, {_PAY_GRADE}, true AS paid,
                   IF({is_hot_key}, spark_partition_id() % {_SQL_SALTS}, 0) AS salt
            FROM ({select_with_hot_keys} {pay}) WHERE {EMPLOYEE_ID} IS NOT NULL AND {DATE} IS NOT NULL
        )
        SELECT {", ".join(_SELECT_EXPRS)}
        FROM facts
        LEFT JOIN (SELECT id AS {JOB_CODE}, job_family AS family_of_job FROM {jobs}) USING ({JOB_CODE})
        {f"LEFT JOIN ({version_counts_sql} HAVING versions > 1) USING ({EMPLOYEE_ID})" if employees else ""}
        LEFT JOIN payroll USING ({join_key}, salt)
        {_REPEAT_SQL if employees else ""}
        WHERE paid OR salts = 1
    """


# Replicate each row once per employee version, in chunks to keep array sizes bounded for hot keys.
_REPEAT_SQL = """
    LATERAL VIEW explode(sequence(0, nvl(versions, 1) - 1, 1024)) runs AS made
    LATERAL VIEW explode(sequence(1, least(nvl(versions, 1) - made, 1024))) copies AS copy
"""


def join_star(star: StarSchema) -> DataFrame:
    """Return the same rows as ``star_join_sql``, handling skew in every table regardless of session config.

    The workforce fact is shuffled once, for the pay join. The employee dimension adds no columns, so it is
    aggregated to counts for IDs with multiple versions, and their rows are replicated in the final step.
    """
    facts_df = conform(
        star.workforce,
        RAW_ATTRIBUTE_NAMES,
        WORKFORCE_COLUMNS | {JOB_CODE: ColumnKind.KEY},
    )
    pay_df = drop_null_keys(star.pay).select(*SNAPSHOT_KEY, _BASE_PAY, _PAY_GRADE)
    job_families_df = star.jobs.select(
        F.col("id").alias(JOB_CODE), F.col("job_family").alias("family_of_job")
    )
    multi_version_df = (
        drop_nulls(star.employees, EMPLOYEE_ID)
        .groupBy(EMPLOYEE_ID)
        .count()
        .filter("count > 1")
    )
    steps = {
        "paid": lambda: left_join_skewed(facts_df, pay_df, SNAPSHOT_KEY),
        "jobs": lambda: materialize(job_families_df),
        "versions": lambda: materialize(multi_version_df, most=F.max("count")),
    }
    with_pay_df, jobs, version_counts = run_concurrently(
        facts_df.sparkSession, steps
    ).values()
    joined_df = join_lookup(
        join_lookup(with_pay_df, jobs, [JOB_CODE]), version_counts, [EMPLOYEE_ID]
    ).selectExpr(*_SELECT_EXPRS, "count")
    return replicate_rows(
        joined_df, F.coalesce("count", F.lit(1)), version_counts.metrics["most"] or 1
    ).drop("count")


def join_star_as_of(star: StarSchema) -> DataFrame:
    """Build the logical workforce table with exactly one row per fact row, even if joined tables have duplicate keys.

    Adds ``version_date``, ``manager_id`` and ``gender`` from the employee version effective on the snapshot date.
    Duplicate keys resolve to the highest pay, the lowest manager ID and the first label in sort order.
    """
    facts_df = conform(
        star.workforce,
        RAW_ATTRIBUTE_NAMES,
        WORKFORCE_COLUMNS | {JOB_CODE: ColumnKind.KEY},
    )
    pay_df = _daily_pay(star.pay, _BASE_PAY, _PAY_GRADE)
    versions_df = daily_versions(star.employees, ["manager_id", "gender"])
    job_families_df = star.jobs.groupBy(F.col("id").alias(JOB_CODE)).agg(
        F.min("job_family").alias("_family")
    )

    joined_df = as_of_join(
        join_lookup(facts_df, job_families_df, [JOB_CODE]),
        EMPLOYEE_ID,
        DATE,
        _pay=pay_df,
        _person=versions_df,
    )
    same_day_pay = F.when(F.col("_pay")[DATE] == F.col(DATE), F.col("_pay"))
    overrides = {
        "job_family": F.coalesce("_family", "job_family"),
        "compensation_amount": F.coalesce(
            same_day_pay["amount"], "compensation_amount"
        ),
        "pay_band": F.coalesce(same_day_pay["grade"], "pay_band"),
    }
    return joined_df.withColumns(overrides).select(
        *WORKFORCE_COLUMNS,
        F.col("_person")[DATE].alias("version_date"),
        "_person.manager_id",
        "_person.gender",
    )


def audit_star_join(star: StarSchema) -> DataFrame:
    """Count the fact rows per month that are unmatched or fan out in ``join_star``. Both bias every score.

    Matches are counted without producing the joined rows. The facts are pre-aggregated before each join,
    so a hot key is reduced to a few weighted rows.
    """
    pay_counts_df = (
        drop_null_keys(star.pay).groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("pay"))
    )
    version_counts_df = star.employees.groupBy(EMPLOYEE_ID).agg(
        F.count("*").alias("employee")
    )
    job_counts_df = star.jobs.groupBy(F.col("id").alias(JOB_CODE)).agg(
        F.count("*").alias("job")
    )
    match_counts_df = (
        star.workforce.groupBy(*SNAPSHOT_KEY, JOB_CODE)
        .agg(F.count("*").alias("rows"))
        .join(pay_counts_df, list(SNAPSHOT_KEY), "left")
        .join(version_counts_df, EMPLOYEE_ID, "left")
        .groupBy(snapshot_month(), JOB_CODE, "pay", "employee")
        .agg(F.sum("rows").alias("rows"))
        .join(job_counts_df, JOB_CODE, "left")
    )
    fanout = (
        F.coalesce("pay", F.lit(1))
        * F.coalesce("employee", F.lit(1))
        * F.coalesce("job", F.lit(1))
    )
    row_count = F.col("rows")
    return match_counts_df.groupBy(SNAPSHOT_MONTH).agg(
        F.sum(row_count).alias("fact_rows"),
        F.sum(row_count * fanout).alias("joined_rows"),
        F.sum(F.when(fanout > 1, row_count).otherwise(0)).alias("multiplied_rows"),
        F.max(fanout).alias("max_factor"),
        *(
            F.sum(F.when(F.isnull(side), row_count).otherwise(0)).alias(
                f"no_{side}_rows"
            )
            for side in ("pay", "employee", "job")
        ),
    )


def reconcile_payroll(star: StarSchema, tolerance: float = 0.01) -> DataFrame:
    """Summarize monthly mismatches between payroll and the workforce fact. The star join silently prefers payroll.

    Counts are of employees, compared on their latest row of the month in each source, so the snapshot dates
    need not match. Pay differs when the absolute difference exceeds ``tolerance`` times the payroll amount.
    ``net_pay_gap`` is the sum of payroll minus fact amounts where both are non-null.
    """
    facts_df = _monthly_pay(
        conform(star.workforce, RAW_ATTRIBUTE_NAMES),
        "compensation_amount",
        "pay_band",
        "fact",
    )
    payroll_df = _monthly_pay(star.pay, _BASE_PAY, _PAY_GRADE, "payroll")
    pay_diff = F.col("payroll.amount") - F.col("fact.amount")
    by_month = facts_df.join(payroll_df, [EMPLOYEE_ID, SNAPSHOT_MONTH], "full").groupBy(
        SNAPSHOT_MONTH
    )
    return by_month.agg(
        F.count_if(F.isnotnull("fact") & F.isnotnull("payroll")).alias("in_both"),
        F.count_if(F.isnull("payroll")).alias("not_on_payroll"),
        F.count_if(F.isnull("fact")).alias("only_on_payroll"),
        F.count_if(F.abs(pay_diff) > F.abs("payroll.amount") * tolerance).alias(
            "pay_differs"
        ),
        F.count_if(F.col("payroll.grade") != F.col("fact.grade")).alias("band_differs"),
        stable_sum(pay_diff).alias("net_pay_gap"),
    )


def _daily_pay(df: DataFrame, amount_col: str, grade_col: str) -> DataFrame:
    by_snapshot_key = drop_null_keys(df).groupBy(*SNAPSHOT_KEY)
    return by_snapshot_key.agg(
        F.max(as_double(amount_col)).alias("amount"), F.min(grade_col).alias("grade")
    )


def _monthly_pay(
    df: DataFrame, amount_col: str, grade_col: str, output_col: str
) -> DataFrame:
    """Return the latest pay per employee and month as a struct, breaking ties by highest amount, then lowest grade."""
    pay_struct = F.struct(
        as_double(amount_col).alias("amount"), F.col(grade_col).alias("grade")
    )
    pay_df = df.select(*SNAPSHOT_KEY, snapshot_month(), pay_struct.alias(output_col))
    order_by = [
        F.desc(DATE),
        F.desc_nulls_last(f"{output_col}.amount"),
        F.asc_nulls_last(f"{output_col}.grade"),
    ]
    return first_per_key(pay_df, [EMPLOYEE_ID, SNAPSHOT_MONTH], order_by).drop(DATE)


def _rename_columns(table: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    fields = {
        name.lower(): find_field(table.schema, source_name)
        for name, source_name in mapping.items()
    }
    if missing_cols := [
        source_name
        for name, source_name in mapping.items()
        if fields[name.lower()] is None
    ]:
        raise InputRejected(missing_cols)
    mapped_names = {*fields, *(field.name.lower() for field in fields.values())}
    passthrough_cols = [
        quoted(name) for name in table.columns if name.lower() not in mapped_names
    ]
    return table.selectExpr(
        *(f"{quoted(field.name)} AS {name}" for name, field in fields.items()),
        *passthrough_cols,
    )
