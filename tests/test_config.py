import json

import pytest

from crewgauge import ConfigError, JobConfig, load_config, load_profile
from crewgauge.config import OUTPUTS, PROFILES, load_scenarios
from crewgauge.rules import DEFAULT_RULES, CareerStep, PayRules, Rules

MINIMAL_CONFIG = {
    "source": {"table": "people"},
    "outputs": {"attrition_table": "scores.risk"},
}


def test_minimal_config_uses_default_rules():
    config = JobConfig.from_mapping(MINIMAL_CONFIG)
    assert (config.source.table, config.outputs, config.rules) == (
        "people",
        {"attrition": "scores.risk"},
        DEFAULT_RULES,
    )
    assert (config.write_mode, config.audit_table) == ("overwrite", "scores.run_audit")


@pytest.mark.parametrize(
    ("suffix", "text"),
    [
        ("json", json.dumps(MINIMAL_CONFIG)),
        ("toml", 'source.table = "people"\noutputs.attrition = "scores.risk"'),
        (
            "yaml",
            "source: {gold_hr_table: people, notes: {a: b}}\noutputs: {attrition_table: scores.risk}\ncarry:",
        ),
    ],
)
def test_all_file_formats_load_same_config(tmp_path, suffix, text):
    if suffix == "yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"job.{suffix}"
    path.write_text(text)
    assert load_config(path) == JobConfig.from_mapping(MINIMAL_CONFIG)


@pytest.mark.parametrize(
    ("name", "text"), [("job.toml", "source = ["), ("job.json", "[1]"), ("job.ini", "")]
)
def test_invalid_file_error_includes_filename(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(ConfigError, match=name):
        load_config(tmp_path / name)


@pytest.mark.parametrize("name", PROFILES)
def test_every_profile_defines_all_outputs(name):
    assert tuple(load_profile(name).outputs) == OUTPUTS


@pytest.mark.parametrize(
    ("query", "kind"), [("SELECT 1", "sql"), ("  ", "table"), (None, "table")]
)
def test_non_blank_query_takes_precedence_over_table(query, kind):
    assert (
        JobConfig.from_mapping(
            MINIMAL_CONFIG | {"source": {"table": "t", "sql_query": query}}
        ).source.kind
        == kind
    )


def test_use_cases_and_mappings_override_only_specified_keys():
    use_cases = {
        "attrition": {"features": ["a", "b"]},
        "internal_mobility": {
            "steps": [{"suffix": " II", "min_rating": 4, "min_tenure": 24}]
        },
    }
    naming = {"naming": "raw_attributes", "column_mappings": {"pay_band": "Grade"}}
    config = JobConfig.from_mapping(MINIMAL_CONFIG | naming | {"use_cases": use_cases})
    assert config.rules.attrition.terms == [("a", 1.0), ("b", 1.0)]
    assert config.rules.mobility.steps == [CareerStep(" II", 4, 24)]
    assert config.rules.flight == DEFAULT_RULES.flight
    assert (
        config.column_mappings["pay_band"],
        config.column_mappings["headcount"],
    ) == ("Grade", "FTE_Factor")


def test_scenarios_are_loaded_from_file_and_validated(tmp_path):
    path = tmp_path / "what_if.toml"
    path.write_text("[strict.comp_anomaly]\nhigh_threshold = 4")
    assert load_scenarios(path) == {"strict": Rules(pay=PayRules(high_threshold=4))}
    path.write_text("[hollow.attrition]\nfeatures = []")
    with pytest.raises(ConfigError, match="at least one feature"):
        load_scenarios(path)


def test_mlflow_section_maps_to_tracking_config():
    config = JobConfig.from_mapping(
        MINIMAL_CONFIG | {"mlflow": {"enabled": False, "experiment": "people"}}
    )
    assert (config.tracking.enabled, config.tracking.experiment) == (False, "people")


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"source": None}, "lacks its source"),
        ({"outputs": {}}, "lacks its outputs"),
        ({"source": "people"}, "source must be a section"),
        ({"source": {"sql_query": ""}}, "table name or a SQL query"),
        ({"source": {"table": "t", "sql_querry": "SELECT 1"}}, "'sql_querry'"),
        ({"outputs": {"salary_table": "t"}}, "'salary'"),
        ({"outputs": {"attrition": "t", "flight_risk": "T"}}, "same table"),
        ({"outputs": {"attrition": "People"}}, "same table"),
        ({"write_mode": "replace"}, "'replace'"),
        ({"write_mode": "merge"}, "needs merge_keys"),
        (
            {
                "write_mode": "merge",
                "merge_keys": ["employee_id"],
                "outputs": {"schema": "s"},
            },
            "demand_forecast",
        ),
        ({"naming": "shouting"}, "'shouting'"),
        ({"writemode": "append"}, "writemode"),
        ({"partition_by": "business_unit"}, "partition_by must be a list"),
        ({"parallel_writes": 0}, "at least 1"),
        (
            {"use_cases": {"attrition": {"features": ["a"], "weights": [1, 2]}}},
            "1 features but 2 weights",
        ),
        (
            {"use_cases": {"workforce_health_score": {"weights": {"attrition": 1}}}},
            "absenteeism",
        ),
        ({"use_cases": {"flight_risk": {"engagment_col": "x"}}}, "engagment_col"),
    ],
)
def test_invalid_config_fails_fast_with_descriptive_error(change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        JobConfig.from_mapping(MINIMAL_CONFIG | change)
