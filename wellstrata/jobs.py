"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wellstrata import streaming
from wellstrata.plans import (
    articles,
    charts,
    crawl,
    indicators,
    industry,
    medical,
    portal,
    quality,
    rebuild,
    warehouse,
    weather,
)

JOB_MODULES = (
    warehouse,
    medical,
    indicators,
    industry,
    weather,
    crawl,
    articles,
    rebuild,
    portal,
    charts,
    quality,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
