"""Chart data for the dashboard."""

from wellstrata.plans.charts.dashboard import chart_bridge_refresh, chart_json_payloads
from wellstrata.plans.charts.tables import (
    chart_content_trend,
    chart_institution_by_region,
    chart_institution_type,
    chart_latest_year_resources,
    chart_medical_resources,
    chart_resource_category,
)

__all__ = [
    "chart_bridge_refresh",
    "chart_json_payloads",
    "chart_content_trend",
    "chart_institution_by_region",
    "chart_institution_type",
    "chart_latest_year_resources",
    "chart_medical_resources",
    "chart_resource_category",
]
