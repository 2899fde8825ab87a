"""Medical resources: parse yearbook tables and hospital notices, run quality checks and build multi-year views."""

from wellstrata.plans.medical.analysis import (
    medical_grid_completion,
    medical_province_profile,
)
from wellstrata.plans.medical.checks import (
    medical_null_policy_filter,
    medical_parts_vs_whole,
    medical_validation_report,
    province_coverage_check,
)
from wellstrata.plans.medical.notices import (
    hospital_notice_parse,
    hospital_notice_validation,
)
from wellstrata.plans.medical.snapshots import (
    province_snapshot_normalize,
    province_snapshot_validation,
)

__all__ = [
    "medical_grid_completion",
    "medical_province_profile",
    "medical_null_policy_filter",
    "medical_parts_vs_whole",
    "medical_validation_report",
    "province_coverage_check",
    "hospital_notice_parse",
    "hospital_notice_validation",
    "province_snapshot_normalize",
    "province_snapshot_validation",
]
