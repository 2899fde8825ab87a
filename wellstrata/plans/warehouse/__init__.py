"""Warehouse jobs that load the five datasets from raw text into cleaned and aggregated layers."""

from wellstrata.plans.warehouse.layers import (
    article_warehouse,
    indicator_warehouse,
    industry_warehouse,
    medical_warehouse,
    weather_warehouse,
)
from wellstrata.plans.warehouse.refresh import warehouse_refresh_all
from wellstrata.plans.warehouse.rejections import warehouse_rejection_report
from wellstrata.plans.warehouse.table_chain import (
    article_table_chain,
    indicator_table_chain,
    industry_table_chain,
    medical_table_chain,
    weather_table_chain,
)

__all__ = [
    "medical_warehouse",
    "indicator_warehouse",
    "industry_warehouse",
    "weather_warehouse",
    "article_warehouse",
    "warehouse_refresh_all",
    "warehouse_rejection_report",
    "medical_table_chain",
    "indicator_table_chain",
    "industry_table_chain",
    "weather_table_chain",
    "article_table_chain",
]
