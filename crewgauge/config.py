"""Load job configuration from a mapping, a TOML, JSON or YAML file, or a built-in profile.

All settings are validated when the configuration is built, before any data is read.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any, TypeVar

from crewgauge import rules
from crewgauge.errors import ConfigError
from crewgauge.rules import CareerStep, Rules, require_one_of, require_positive
from crewgauge.schema import (
    SNAPSHOT_MONTH,
    COLUMN_MAPPINGS,
    WORKFORCE_COLUMNS,
    ColumnKind,
)
from crewgauge.sinks.tables import WRITE_MODES
from crewgauge.sources.catalog import Source

Built = TypeVar("Built")

OUTPUTS = (
    "attrition",
    "demand_forecast",
    "flight_risk",
    "internal_mobility",
    "dei_forecast",
    "comp_anomaly",
    "workforce_health",
)

# Outputs where each row depends on a single source row. Only these can be merged from a change feed.
MERGEABLE_OUTPUTS = ("attrition", "flight_risk", "internal_mobility")

# Outputs with one row per source row.
ROW_LEVEL_OUTPUTS = (*MERGEABLE_OUTPUTS, "comp_anomaly")

PROFILES = ("curated", "raw_attributes", "business_names", "star_join")
_PROFILES_DIR = resources.files("crewgauge") / "profiles"

# Maps each ``use_cases`` section to the name and type of the ``Rules`` field it populates.
_USE_CASES = {
    "attrition": ("attrition", rules.AttritionRules),
    "workforce_demand": ("demand", rules.DemandRules),
    "flight_risk": ("flight", rules.FlightRules),
    "internal_mobility": ("mobility", rules.MobilityRules),
    "dei_forecast": ("diversity", rules.DiversityRules),
    "comp_anomaly": ("pay", rules.PayRules),
    "workforce_health_score": ("health", rules.HealthRules),
}


@dataclass(frozen=True)
class TrackingConfig:
    """Run tracking settings. If ``table`` is unset, runs are logged to ``run_audit`` in the first output's schema."""

    enabled: bool = True
    table: str | None = None
    experiment: str | None = None
    run_name: str = "workforce-analytics"
    tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class JobConfig:
    """Source, rules and outputs of the analytics job. See the README for each setting."""

    source: Source
    outputs: Mapping[str, str]
    rules: Rules = field(default_factory=Rules)
    column_mappings: Mapping[str, str] = field(default_factory=dict)
    required_columns: Sequence[str] = ()
    reject_null_ids: bool = False
    verify_outputs: bool = False
    write_mode: str = "overwrite"
    merge_keys: Sequence[str] = ()
    latest_by: Sequence[str] = ()
    carry: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    table_format: str = "parquet"
    parallel_writes: int = len(OUTPUTS)
    tracking: TrackingConfig = field(default_factory=TrackingConfig)
    app_name: str = "crewgauge"

    def __post_init__(self) -> None:
        if not self.outputs:
            raise ConfigError("The configuration names no output table.")
        for name in self.outputs:
            require_one_of("An output", name, OUTPUTS)
        tables = [
            table.lower()
            for table in (self.source.table, *self.outputs.values(), self.audit_table)
            if table
        ]
        if len(set(tables)) < len(tables):
            raise ConfigError(
                "The source, the outputs and the audit must not name the same table twice."
            )
        for setting in (
            "required_columns",
            "merge_keys",
            "latest_by",
            "carry",
            "partition_by",
        ):
            if isinstance(getattr(self, setting), str):
                raise ConfigError(f"{setting} must be a list of columns.")
        require_one_of("write_mode", self.write_mode, (*WRITE_MODES, "merge"))
        if (self.write_mode == "merge" or self.latest_by) and not self.merge_keys:
            raise ConfigError("A job that merges or sets latest_by needs merge_keys.")
        if self.write_mode == "merge" and (
            unmergeable := [
                name for name in self.outputs if name not in MERGEABLE_OUTPUTS
            ]
        ):
            raise ConfigError(
                f"These outputs need the whole source and cannot be merged: {', '.join(unmergeable)}."
            )
        require_positive("parallel_writes", self.parallel_writes)
        if unknown := sorted(
            self.column_mappings.keys() - WORKFORCE_COLUMNS.keys() - self.inputs.keys()
        ):
            raise ConfigError(
                f"column_mappings names what is no logical column and no input: {', '.join(unknown)}."
            )

    @property
    def carried(self) -> list[str]:
        """Passthrough columns for row-level tables: merge keys, ``carry`` columns and partition columns."""
        return list(dict.fromkeys([*self.merge_keys, *self.carry, *self.partition_by]))

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        """Logical columns to read from the source. Excludes the snapshot month, which is derived."""
        extra_cols = [
            name for name in (*self.carried, *self.latest_by) if name != SNAPSHOT_MONTH
        ]
        return {
            name: WORKFORCE_COLUMNS.get(name, ColumnKind.KEY) for name in extra_cols
        } | self.rules.inputs

    @property
    def audit_table(self) -> str:
        schema, dot, _ = next(iter(self.outputs.values())).rpartition(".")
        return self.tracking.table or f"{schema}{dot}run_audit"

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a configuration from a mapping. Unknown settings are rejected because they are usually typos."""
        if missing := [
            section for section in ("source", "outputs") if not settings.get(section)
        ]:
            raise ConfigError(f"The configuration lacks its {' and '.join(missing)}.")
        remaining = {key: value for key, value in settings.items() if value is not None}
        for section in (
            "source",
            "outputs",
            "column_mappings",
            "use_cases",
            "tracking",
            "mlflow",
        ):
            if not isinstance(remaining.get(section, {}), Mapping):
                raise ConfigError(f"{section} must be a section of settings.")
        naming = remaining.pop("naming", "logical")
        require_one_of("naming", naming, tuple(COLUMN_MAPPINGS))
        parsed_sections = {
            "source": _parse_source(remaining.pop("source")),
            "outputs": _parse_outputs(remaining.pop("outputs")),
            "rules": _parse_rules(remaining.pop("use_cases", {})),
            "column_mappings": COLUMN_MAPPINGS[naming]
            | dict(remaining.pop("column_mappings", {})),
            "tracking": _build_from_settings(
                "tracking",
                TrackingConfig,
                {**remaining.pop("mlflow", {}), **remaining.pop("tracking", {})},
            ),
        }
        return _build_from_settings(
            "the configuration", cls, remaining | parsed_sections
        )


def load_config(path: str | Path, **overrides: Any) -> JobConfig:
    """Load a configuration file. Keyword arguments override its top-level settings."""
    return JobConfig.from_mapping(_read_settings(Path(path)) | overrides)


def load_profile(name: str, **overrides: Any) -> JobConfig:
    """Load one of the built-in ``PROFILES``. Keyword arguments override its top-level settings."""
    require_one_of("The profile", name, PROFILES)
    return JobConfig.from_mapping(
        _read_settings(_PROFILES_DIR / f"{name}.toml") | overrides
    )


def load_scenarios(path: str | Path | None = None) -> dict[str, Rules]:
    """Named sets of rules for what-if comparisons, from a file like the shipped ``what_if.toml``."""
    settings = _read_settings(Path(path) if path else _PROFILES_DIR / "what_if.toml")
    return {name: _parse_rules(use_cases) for name, use_cases in settings.items()}


def _read_settings(file: Traversable) -> dict[str, Any]:
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    parse = parsers.get(Path(file.name).suffix)
    if parse is None:
        raise ConfigError(
            f"{file} is neither a TOML, JSON or YAML file nor a profile ({', '.join(PROFILES)})."
        )
    try:
        settings = parse(file.read_text(encoding="utf-8"))
    except ValueError as error:
        raise ConfigError(f"{file} cannot be read: {error}") from error
    if not isinstance(settings, dict):
        raise ConfigError(f"{file} does not hold named settings.")
    return settings


def _parse_yaml(text: str) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "Reading YAML needs the PyYAML package; TOML and JSON work without it."
        ) from error
    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _parse_source(section: Mapping[str, Any]) -> Source:
    """Parse the source section, ignoring subsections other than ``star_columns`` (e.g. documentation notes)."""
    settings = {
        key: value
        for key, value in section.items()
        if key == "star_columns" or not isinstance(value, Mapping)
    }
    return _build_from_settings(
        "source", Source, {"table": settings.pop("gold_hr_table", None)} | settings
    )


def _parse_outputs(section: Mapping[str, str]) -> dict[str, str]:
    tables = {key.removesuffix("_table"): table for key, table in section.items()}
    schema = tables.pop("schema", None)
    return ({name: f"{schema}.{name}" for name in OUTPUTS} if schema else {}) | tables


def _parse_rules(use_cases: Mapping[str, Mapping[str, Any]]) -> Rules:
    rules_by_field = {}
    for section, settings in use_cases.items():
        require_one_of("A use case", section, tuple(_USE_CASES))
        if "steps" in settings:
            settings = {
                **settings,
                "steps": [
                    _build_from_settings("a career step", CareerStep, step)
                    for step in settings["steps"]
                ],
            }
        field_name, rules_cls = _USE_CASES[section]
        rules_by_field[field_name] = _build_from_settings(
            f"use_cases.{section}", rules_cls, settings
        )
    return Rules(**rules_by_field)


def _build_from_settings(
    section_name: str, factory: Callable[..., Built], settings: Mapping[str, Any]
) -> Built:
    try:
        return factory(**settings)
    except TypeError as error:
        raise ConfigError(
            f"A setting in {section_name} is unknown or missing: {error}"
        ) from error
