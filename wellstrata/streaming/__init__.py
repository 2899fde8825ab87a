"""Incremental versions of three warehouse outputs. Results are independent of batch boundaries and arrival order."""

from wellstrata.streaming.articles import stream_article_monthly
from wellstrata.streaming.indicators import stream_indicator_upsert
from wellstrata.streaming.weather import stream_weather_monthly

__all__ = [
    "stream_article_monthly",
    "stream_indicator_upsert",
    "stream_weather_monthly",
]
