"""Domain constants shared by the datasets and the portal."""

from datetime import date

# Jobs take the run date as an argument instead of reading the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2026, 7, 1)

# Placeholders that publishers use for missing values: "cannot confirm" and "not public".
UNCONFIRMED = "无法确认"
NOT_PUBLIC = "未公开"

# Dataset catalog values: security level "public" and resource statuses "published" and "cleaned".
PUBLIC = "公开"
RESOURCE_PUBLISHED = "已发布"
RESOURCE_CLEANED = "已清洗"

# Status codes for portal articles and categories.
CONTENT_DRAFT = 0
CONTENT_PUBLISHED = 1
ENABLED = 1

# Active content types and the mapping from content type to category. "application" is retired.
CONTENT_TYPES = ("news", "policy", "knowledge")
CATEGORY_BY_CONTENT_TYPE = {
    "news": "新闻公告",
    "policy": "政策资讯",
    "knowledge": "健康知识",
    "application": "应用",
}

# Industry types: medical devices, drug manufacturing, drug research.
DEVICES = "医疗器械"
DRUG_MANUFACTURING = "药品制造"
DRUG_RESEARCH = "药品研发"
INDUSTRY_TYPES = (DEVICES, DRUG_MANUFACTURING, DRUG_RESEARCH)

# The "nationwide" indicator category.
NATIONWIDE = "全国"
