"""Hourly weather responses and the monthly dataset derived from them."""

from wellstrata.plans.weather.monthly import (
    weather_monthly_rollup,
    weather_region_report,
)
from wellstrata.plans.weather.plausibility import weather_row_quarantine
from wellstrata.plans.weather.responses import (
    approx_weather_percentiles,
    weather_hourly_flatten,
    weather_response_validation,
)

__all__ = [
    "weather_monthly_rollup",
    "weather_region_report",
    "weather_row_quarantine",
    "approx_weather_percentiles",
    "weather_hourly_flatten",
    "weather_response_validation",
]
