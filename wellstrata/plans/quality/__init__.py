"""Data quality reports across all datasets: column profiles, duplicate keys and provenance."""

from wellstrata.plans.quality.profiles import (
    column_type_profile,
    duplicate_key_report,
    missing_value_profile,
)
from wellstrata.plans.quality.provenance import payload_manifest

__all__ = [
    "column_type_profile",
    "duplicate_key_report",
    "missing_value_profile",
    "payload_manifest",
]
