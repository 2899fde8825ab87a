"""Rules that map each feed's raw product categories and statuses to standardized values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    lit,
    lower,
    regexp_replace,
    split,
    upper,
    when,
)

from wellstrata.functions.expressions import (
    classify_by_keyword,
    first_match,
    map_values,
)
from wellstrata.plans.industry.feeds import PART_SEPARATOR, load_product_records
from wellstrata.vocabulary import DEFAULT_RUN_DATE

# The rules in each table are evaluated in order, and the first match applies.

# Device category by the medical specialty of the advisory committee.
DEVICE_SPECIALTIES = (
    (
        ("General, Plastic Surgery", "General Hospital", "Anesthesiology"),
        "外科与综合医疗",
    ),
    (
        (
            "Clinical Chemistry",
            "Microbiology",
            "Hematology",
            "Immunology",
            "Clinical Toxicology",
        ),
        "医学检验与诊断",
    ),
    (("Orthopedic", "Physical Medicine"), "骨科与康复"),
    (("Cardiovascular", "Neurology"), "心脑血管"),
    (("Radiology",), "医学影像"),
    (("Dental",), "口腔医疗"),
    (("Gastroenterology, Urology",), "消化与泌尿"),
    (("Ophthalmic", "Ear, Nose, Throat"), "眼耳鼻喉"),
    (("Obstetrics/Gynecology",), "妇产科"),
)
# Drug category by application number prefix: generic, new drug, biologic.
APPLICATION_PREFIXES = (
    ("ANDA", "获批仿制药"),
    ("NDA", "获批新药"),
    ("BLA", "获批生物制品"),
)
# Listing category by keywords in the product type and marketing category.
LISTING_KEYWORDS = (
    (("BULK", "INGREDIENT"), "原料药制造"),
    (("BIOLOG", "VACCINE", "PLASMA"), "生物制品制造"),
    (("OTC",), "非处方药制造"),
    (("PRESCRIPTION",), "处方药制造"),
)
# Trial category by its most advanced phase.
TRIAL_PHASES = (
    (("PHASE4",), "四期临床"),
    (("PHASE3",), "三期临床"),
    (("PHASE2",), "二期临床"),
    (("PHASE1", "EARLY_PHASE1"), "一期临床"),
)

# Device status by keywords in the decision. The rejection phrase comes first because it contains the approval phrase.
DEVICE_DECISIONS = (
    (("not substantially equivalent",), "未通过"),
    (("substantially equivalent",), "有效"),
    (("withdraw",), "已撤回"),
    (("delete", "rescind"), "已撤销"),
)
# Drug status by keywords in the marketing status.
MARKETING_STATES = (
    (("discontinued",), "已停产"),
    (("tentative",), "暂定批准"),
    (("prescription", "over-the-counter"), "有效"),
)
# Trial status by the registry's status code.
TRIAL_STATES = {
    "NOT_YET_RECRUITING": "尚未招募",
    "RECRUITING": "招募中",
    "ENROLLING_BY_INVITATION": "邀请招募",
    "ACTIVE_NOT_RECRUITING": "进行中（不再招募）",
    "SUSPENDED": "已暂停",
    "TERMINATED": "已终止",
    "COMPLETED": "已完成",
    "WITHDRAWN": "已撤回",
}


def category_group() -> Column:
    """Return the standardized category for a record's `feed` and `category`."""
    category_upper = upper("category")
    specialty = regexp_replace("category", r" ?\([^()]+\)\z", "")
    phases = split(category_upper, PART_SEPARATOR)
    specialty_rules = (
        (specialty.isin(*names), group) for names, group in DEVICE_SPECIALTIES
    )
    prefix_rules = (
        (category_upper.startswith(prefix), group)
        for prefix, group in APPLICATION_PREFIXES
    )
    phase_rules = (
        (arrays_overlap(phases, lit(list(names))), group)
        for names, group in TRIAL_PHASES
    )
    category_by_feed = {
        "device": first_match(specialty_rules, default="其他或未知"),
        "drug": first_match(prefix_rules, default="获批其他药品"),
        "listing": classify_by_keyword(
            category_upper, LISTING_KEYWORDS, default="其他药品制造"
        ),
        "trial": first_match(phase_rules, default="未分期研发"),
    }
    return map_values("feed", category_by_feed)


def status_group() -> Column:
    """Return the standardized status for a record's `feed` and `status`."""
    status_lower = lower("status")
    status_by_feed = {
        "device": classify_by_keyword(status_lower, DEVICE_DECISIONS, default="其他"),
        "drug": classify_by_keyword(status_lower, MARKETING_STATES, default="其他"),
        "listing": when(status_lower.contains("过期"), "已过期").otherwise("有效"),
        "trial": map_values(upper("status"), TRIAL_STATES, default="状态未知"),
    }
    return map_values("feed", status_by_feed)


def industry_category_rules(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each product record's raw category and the standardized category it maps to."""
    records = load_product_records(spark, data_dir, run_date).select(
        "document_id", "position", "feed", "category"
    )
    return records.distinct().withColumn("category_group", category_group())


def industry_status_rules(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each product record's raw status and the standardized status it maps to."""
    records = load_product_records(spark, data_dir, run_date).select(
        "document_id", "position", "feed", "status"
    )
    return records.distinct().withColumn("status_group", status_group())
