"""Parameters for the seven analytics.

The scores are transparent formulas, not calibrated probabilities. Fields ending in ``_col`` name
logical columns; ``inputs`` maps each required column to the ``ColumnKind`` used to read it from a source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from crewgauge.errors import ConfigError
from crewgauge.schema import DATE, EMPLOYEE_ID, BUSINESS_UNIT, ColumnKind

# Attrition risk points per unit of each feature.
ATTRITION_WEIGHTS = {
    "tenure_months": 0.6,
    "salary_change_pct": 0.5,
    "promotion_count_12m": -0.7,
    "performance_rating": -0.4,
    "manager_changes_12m": 0.7,
    "internal_moves_12m": -0.5,
    "absence_days_90d": 0.6,
    "engagement_score": -0.6,
}

# Weight of each signal in the health index.
HEALTH_WEIGHTS = {
    "attrition": 0.25,
    "hiring_velocity": 0.15,
    "engagement": 0.15,
    "diversity": 0.15,
    "absenteeism": 0.10,
    "mobility": 0.10,
    "flight_risk": 0.05,
    "comp_anomaly": 0.05,
}


def require_one_of(setting: str, value: str, choices: Sequence[str]) -> None:
    """Raise a ``ConfigError`` listing the valid choices if ``value`` is not one of them."""
    if value not in choices:
        raise ConfigError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}."
        )


def require_positive(setting: str, value: int) -> None:
    """Raise a ``ConfigError`` if ``value`` is not a positive integer."""
    if not isinstance(value, int) or value < 1:
        raise ConfigError(
            f"{setting} must be a whole number of at least 1, not {value!r}."
        )


@dataclass(frozen=True)
class AttritionRules:
    """Attrition risk as a weighted sum of features. Weights default to 1 and are not normalised."""

    features: Sequence[str]
    weights: Sequence[float] | None = None
    high_threshold: float = 75.0
    medium_threshold: float = 40.0

    def __post_init__(self) -> None:
        if isinstance(self.features, str) or not self.features:
            raise ConfigError("Attrition needs a list of at least one feature.")
        if self.weights is not None and len(self.weights) != len(self.features):
            raise ConfigError(
                f"Attrition has {len(self.features)} features but {len(self.weights)} weights."
            )

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The ``(feature, weight)`` pairs, in summation order."""
        weights = [1.0] * len(self.features) if self.weights is None else self.weights
        return [
            (feature, float(weight)) for feature, weight in zip(self.features, weights)
        ]

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return dict.fromkeys(self.features, ColumnKind.MEASURE)


@dataclass(frozen=True)
class FlightRules:
    """Flight risk: points for each key-talent flag, plus points per unit of engagement below 100."""

    top_performer_col: str = "top_performer_flag"
    critical_role_col: str = "critical_role_flag"
    leadership_pipeline_col: str = "leadership_pipeline_flag"
    engagement_col: str = "engagement_score"
    top_performer_points: float = 25.0
    critical_role_points: float = 25.0
    leadership_pipeline_points: float = 20.0
    disengagement_points: float = 0.3
    assumed_engagement: float = 50.0
    high_threshold: float = 70.0
    medium_threshold: float = 40.0

    @property
    def flag_terms(self) -> list[tuple[str, float]]:
        """The ``(column, points)`` pair for each key-talent flag."""
        return [
            (self.top_performer_col, self.top_performer_points),
            (self.critical_role_col, self.critical_role_points),
            (self.leadership_pipeline_col, self.leadership_pipeline_points),
        ]

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return {flag: ColumnKind.FLAG for flag, _ in self.flag_terms} | {
            self.engagement_col: ColumnKind.MEASURE
        }


@dataclass(frozen=True)
class CareerStep:
    """A job title suffix and the minimum rating and tenure required for it."""

    suffix: str
    min_rating: float
    min_tenure: float


@dataclass(frozen=True)
class MobilityRules:
    """Mobility: the first career step an employee qualifies for, with confidence based on rating and tenure.

    Tenure thresholds use the same unit as ``tenure_col``. The defaults are low for tenure in months:
    nearly everyone reaches full confidence within three years.
    """

    current_role_col: str = "current_role"
    tenure_col: str = "tenure_months"
    performance_col: str = "performance_rating"
    steps: Sequence[CareerStep] = (
        CareerStep(" - Senior", 4.5, 2),
        CareerStep(" - Lead", 3.5, 1),
    )
    full_rating: float = 5.0
    rating_share: float = 0.7
    full_tenure: float = 10.0
    tenure_share: float = 0.3

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return {
            self.current_role_col: ColumnKind.LABEL,
            self.tenure_col: ColumnKind.MEASURE,
            self.performance_col: ColumnKind.MEASURE,
        }


@dataclass(frozen=True)
class Trend:
    """A monthly sum or mean, forecast as its trailing moving average multiplied by ``factor``."""

    name: str
    date_col: str
    value_col: str
    additive: bool
    factor: float
    window_months: int
    places: int

    @property
    def actual_col(self) -> str:
        return f"actual_{self.name}"

    @property
    def forecast_col(self) -> str:
        return f"forecast_{self.name}"


@dataclass(frozen=True)
class DemandRules:
    """Headcount demand: summed per month, with the forecast rounded to a whole number."""

    date_col: str = DATE
    headcount_col: str = "headcount"
    growth_factor: float = 1.01
    window_months: int = 3

    def __post_init__(self) -> None:
        require_positive("window_months", self.window_months)

    @property
    def trend(self) -> Trend:
        return Trend(
            name="headcount",
            date_col=self.date_col,
            value_col=self.headcount_col,
            additive=True,
            factor=self.growth_factor,
            window_months=self.window_months,
            places=0,
        )

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return {self.date_col: ColumnKind.DATE, self.headcount_col: ColumnKind.MEASURE}


@dataclass(frozen=True)
class DiversityRules:
    """Diversity ratio: averaged per month, with the forecast rounded to four decimal places."""

    date_col: str = DATE
    diversity_ratio_col: str = "diversity_ratio"
    improvement_rate: float = 0.01
    window_months: int = 3

    def __post_init__(self) -> None:
        require_positive("window_months", self.window_months)

    @property
    def trend(self) -> Trend:
        return Trend(
            name="diversity_ratio",
            date_col=self.date_col,
            value_col=self.diversity_ratio_col,
            additive=False,
            factor=1 + self.improvement_rate,
            window_months=self.window_months,
            places=4,
        )

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return {
            self.date_col: ColumnKind.DATE,
            self.diversity_ratio_col: ColumnKind.MEASURE,
        }


@dataclass(frozen=True)
class PayRules:
    """Pay anomaly detection. Thresholds are in standard deviations from the peer group mean."""

    compensation_col: str = "compensation_amount"
    pay_band_col: str = "pay_band"
    high_threshold: float = 2.5
    medium_threshold: float = 1.5

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        return {
            self.pay_band_col: ColumnKind.LABEL,
            self.compensation_col: ColumnKind.MEASURE,
        }


@dataclass(frozen=True)
class HealthRules:
    """Parameters for the business unit health index.

    ``attribution`` controls which scores count toward a unit. With ``employee``, all of an employee's scores
    count toward every unit they belonged to, weighted by their row count there. With ``snapshot``, a row
    counts only toward its own unit. ``forecast`` selects the ``peak`` or the ``latest`` month of the
    company-wide forecasts.
    """

    business_unit_col: str = BUSINESS_UNIT
    absenteeism_col: str = "absence_days_90d"
    engagement_col: str = "engagement_score"
    hiring_velocity_col: str = "hiring_velocity_score"
    weights: Mapping[str, float] = field(default_factory=HEALTH_WEIGHTS.copy)
    attribution: str = "employee"
    forecast: str = "peak"

    def __post_init__(self) -> None:
        if mismatched_keys := sorted(HEALTH_WEIGHTS.keys() ^ self.weights.keys()):
            raise ConfigError(
                f"Health weights are missing or unknown: {', '.join(mismatched_keys)}."
            )
        require_one_of("attribution", self.attribution, ("employee", "snapshot"))
        require_one_of("forecast", self.forecast, ("peak", "latest"))

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        measures = (self.absenteeism_col, self.engagement_col, self.hiring_velocity_col)
        return {self.business_unit_col: ColumnKind.LABEL} | dict.fromkeys(
            measures, ColumnKind.MEASURE
        )


@dataclass(frozen=True)
class Rules:
    """The rules for all seven analytics."""

    attrition: AttritionRules = AttritionRules(
        tuple(ATTRITION_WEIGHTS), tuple(ATTRITION_WEIGHTS.values())
    )
    demand: DemandRules = DemandRules()
    flight: FlightRules = FlightRules()
    mobility: MobilityRules = MobilityRules()
    diversity: DiversityRules = DiversityRules()
    pay: PayRules = PayRules()
    health: HealthRules = field(default_factory=HealthRules)

    @property
    def inputs(self) -> dict[str, ColumnKind]:
        required_columns = {EMPLOYEE_ID: ColumnKind.KEY}
        for rule_field in fields(self):
            required_columns |= getattr(self, rule_field.name).inputs
        return required_columns


DEFAULT_RULES = Rules()
