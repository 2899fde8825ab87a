"""Consolidate health-industry products from four registries' JSON feeds into one cleaned dataset."""

from wellstrata.plans.industry.feeds import (
    device_records_flatten,
    drug_products_flatten,
    listing_records_flatten,
    trial_records_flatten,
)
from wellstrata.plans.industry.groups import (
    industry_category_rules,
    industry_status_rules,
)
from wellstrata.plans.industry.products import (
    approx_industry_distinct_products,
    industry_cleaning_report,
    industry_collect_and_clean,
    industry_feed_quota,
)

__all__ = [
    "device_records_flatten",
    "drug_products_flatten",
    "listing_records_flatten",
    "trial_records_flatten",
    "industry_category_rules",
    "industry_status_rules",
    "approx_industry_distinct_products",
    "industry_cleaning_report",
    "industry_collect_and_clean",
    "industry_feed_quota",
]
