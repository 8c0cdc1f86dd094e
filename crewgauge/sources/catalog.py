"""A job's data source: a catalog table, a star schema or a SQL query."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crewgauge.errors import ConfigError
from crewgauge.sources.star import (
    StarSchema,
    StarColumns,
    validate_star_columns,
    join_star,
)


@dataclass(frozen=True)
class Source:
    """Source configuration. The order of precedence is a non-blank SQL query, a star schema, then a table.

    ``star_columns`` maps column names in the star schema's tables where they differ from the library's.
    """

    table: str | None = None
    sql_query: str | None = None
    star_schema: str | None = None
    star_columns: StarColumns = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_star_columns(self.star_columns)
        if self.kind == "table" and not self.table:
            raise ConfigError(
                "The source needs a star schema, a table name or a SQL query."
            )

    @property
    def kind(self) -> str:
        if (self.sql_query or "").strip():
            return "sql"
        return "star" if self.star_schema else "table"

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind == "sql":
            return spark.sql(self.sql_query)
        return (
            join_star(self.star(spark))
            if self.kind == "star"
            else spark.table(self.table)
        )

    def star(self, spark: SparkSession) -> StarSchema:
        """Load the four tables of ``star_schema``, with columns mapped to the library's names."""
        if not self.star_schema:
            raise ConfigError("The source names no star schema.")
        return StarSchema.from_schema(spark, self.star_schema).mapped(self.star_columns)


def is_plain_scan(frame: DataFrame) -> bool:
    """Return whether recomputing the DataFrame costs only a scan, unlike a view with joins or aggregations."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()
