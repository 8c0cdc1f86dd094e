"""The logical workforce schema and column mappings for known source systems."""

from __future__ import annotations

from enum import Enum


class ColumnKind(Enum):
    """How a logical column is read from a source."""

    KEY = "key"  # required; keeps the source type
    DATE = "date"  # required; cast to date
    MEASURE = "measure"  # cast to double
    FLAG = "flag"  # keeps a numeric or boolean type; strings are cast to double
    LABEL = "label"  # passed through unchanged


EMPLOYEE_ID = "employee_id"
DATE = "snapshot_date"
SNAPSHOT_MONTH = "snapshot_month"
BUSINESS_UNIT = "business_unit"
CHANGE_ID = "change_id"

# The expected grain is one row per employee and date, but no source enforces uniqueness.
SNAPSHOT_KEY = (EMPLOYEE_ID, DATE)

WORKFORCE_COLUMNS: dict[str, ColumnKind] = {
    "employee_id": ColumnKind.KEY,
    "snapshot_date": ColumnKind.DATE,
    "tenure_months": ColumnKind.MEASURE,
    "salary_change_pct": ColumnKind.MEASURE,
    "promotion_count_12m": ColumnKind.MEASURE,
    "performance_rating": ColumnKind.MEASURE,
    "manager_changes_12m": ColumnKind.MEASURE,
    "internal_moves_12m": ColumnKind.MEASURE,
    "absence_days_90d": ColumnKind.MEASURE,
    "engagement_score": ColumnKind.MEASURE,
    "location": ColumnKind.LABEL,
    "job_family": ColumnKind.LABEL,
    "top_performer_flag": ColumnKind.FLAG,
    "critical_role_flag": ColumnKind.FLAG,
    "leadership_pipeline_flag": ColumnKind.FLAG,
    "current_role": ColumnKind.LABEL,
    "headcount": ColumnKind.MEASURE,
    "diversity_ratio": ColumnKind.MEASURE,
    "compensation_amount": ColumnKind.MEASURE,
    "pay_band": ColumnKind.LABEL,
    "business_unit": ColumnKind.LABEL,
    "hiring_velocity_score": ColumnKind.MEASURE,
}

# Logical name -> attribute in the HR system's raw workforce fact table. It has no hiring velocity,
# so the promotion attribute is used as a proxy.
RAW_ATTRIBUTE_NAMES: dict[str, str] = {
    "employee_id": "Employee_ID",
    "snapshot_date": "Snapshot_Date",
    "tenure_months": "Attr_tenure",
    "salary_change_pct": "Attr_change_in_inflation",
    "promotion_count_12m": "Attr_prmtn",
    "performance_rating": "Attr_rating_high",
    "manager_changes_12m": "Attr_mgr_change",
    "internal_moves_12m": "Attr_ltral",
    "absence_days_90d": "HC_Total_Days_On_Leave",
    "engagement_score": "Attr_OV_Engagement",
    "location": "Location_Description",
    "job_family": "Employee_Function",
    "top_performer_flag": "Potential",
    "critical_role_flag": "Eligibility_for_Scorecard_Flag",
    "leadership_pipeline_flag": "Attr_OV_Talent_Development",
    "current_role": "Position_Title",
    "headcount": "FTE_Factor",
    "diversity_ratio": "Attr_OV_Inclusion",
    "compensation_amount": "Wage",
    "pay_band": "GS",
    "business_unit": "HR_Sector",
    "hiring_velocity_score": "Attr_prmtn",
}

# Logical name -> display name in reporting models.
BUSINESS_NAMES: dict[str, str] = {
    "employee_id": "Employee Id",
    "snapshot_date": "Event Date",
    "tenure_months": "Tenure Months",
    "salary_change_pct": "Salary Change Pct",
    "promotion_count_12m": "Promotion Count",
    "performance_rating": "Performance Rating",
    "manager_changes_12m": "Manager Changes 12M",
    "internal_moves_12m": "Lateral Move Count",
    "absence_days_90d": "Absence Days 90D",
    "engagement_score": "Engagement Score",
    "location": "Location",
    "job_family": "Job Family",
    "top_performer_flag": "Top Performer Flag",
    "critical_role_flag": "Critical Role Flag",
    "leadership_pipeline_flag": "Leadership Pipeline Flag",
    "current_role": "Current Role",
    "headcount": "Headcount",
    "diversity_ratio": "Diversity Ratio",
    "compensation_amount": "Compensation Amount",
    "pay_band": "Pay Band",
    "business_unit": "Business Unit",
    "hiring_velocity_score": "Hiring Velocity Score",
}

COLUMN_MAPPINGS: dict[str, dict[str, str]] = {
    "logical": {},
    "raw_attributes": RAW_ATTRIBUTE_NAMES,
    "business_names": BUSINESS_NAMES,
}
