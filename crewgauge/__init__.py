"""Workforce analytics on Spark: risk scores, forecasts, pay checks and unit health from employee snapshots."""

from crewgauge.config import JobConfig, load_config, load_profile
from crewgauge.errors import ConfigError, InputRejected, WriteRefused
from crewgauge.operators.conform import conform
from crewgauge.plans.analytics import plan_outputs, run_job
from crewgauge.plans.views import define_views
from crewgauge.rules import Rules

__all__ = [
    "ConfigError",
    "InputRejected",
    "JobConfig",
    "Rules",
    "WriteRefused",
    "conform",
    "define_views",
    "load_config",
    "load_profile",
    "plan_outputs",
    "run_job",
]
