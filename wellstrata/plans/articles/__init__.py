"""Jobs for crawled articles: cleaning, deduplication, content type classification and publishing activity."""

from wellstrata.plans.articles.activity import article_monthly_activity
from wellstrata.plans.articles.classifier import article_type_classifier
from wellstrata.plans.articles.cleaning import article_clean, article_cleaning_report
from wellstrata.plans.articles.duplicates import (
    article_duplicate_groups,
    article_row_outcomes,
)
from wellstrata.plans.articles.fields import (
    article_field_normalize,
    article_title_clean,
)
from wellstrata.plans.articles.handover import article_csv_round_trip

__all__ = [
    "article_monthly_activity",
    "article_type_classifier",
    "article_clean",
    "article_cleaning_report",
    "article_duplicate_groups",
    "article_row_outcomes",
    "article_field_normalize",
    "article_title_clean",
    "article_csv_round_trip",
]
