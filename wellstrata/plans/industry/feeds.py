"""Flatten four nested JSON registry feeds into a common product record schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    upper,
    when,
)

from wellstrata.functions.dates import parse_registry_date
from wellstrata.functions.documents import parse_object
from wellstrata.functions.expressions import bind, first_match
from wellstrata.functions.text import (
    if_empty,
    join_non_empty,
    nfkc,
    null_to_empty,
    squeeze,
)
from wellstrata.functions.urls import percent_encode
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import (
    DEFAULT_RUN_DATE,
    DEVICES,
    DRUG_MANUFACTURING,
    DRUG_RESEARCH,
    NOT_PUBLIC,
)

REGISTRY_URL = "https://registry.example/"
RECORD_FIELDS = (
    "industry_id",
    "industry_type",
    "product_name",
    "category",
    "registrant_region",
    "approval_date",
    "status",
    "source_url",
)
PART_SEPARATOR = " / "

# Years before 1900 or more than five years after the run date are treated as typos.
_FIRST_YEAR, _YEARS_AHEAD = 1900, 5
_MAX_LISTED_NAMES = 3


@dataclass(frozen=True)
class Feed:
    """A feed's schema and the function that maps a parsed document and run date to an array of product records."""

    schema: str
    records: Callable[[Column, date], Column]


def _device_records(device: Column, run_date: date) -> Column:
    code = when(
        device["product_code"] != "", format_string("(%s)", device["product_code"])
    )
    region = join_non_empty(
        PART_SEPARATOR, device["country_code"], device["state"], device["city"]
    )
    record = _build_record(
        industry_id=_add_prefix("DEV-", device["k_number"]),
        industry_type=lit(DEVICES),
        product_name=device["device_name"],
        category=concat_ws(
            " ", if_empty(device["advisory_committee_description"], "Unknown"), code
        ),
        registrant_region=if_empty(region, NOT_PUBLIC),
        approval_date=_parse_date(device["decision_date"], run_date),
        status=if_empty(device["decision_description"], "Unknown"),
        source_url=_add_prefix(
            REGISTRY_URL + "device?ID=", percent_encode(device["k_number"])
        ),
    )
    return array(record)


def _drug_records(drug: Column, run_date: date) -> Column:
    """Build one record per product, dated by the earliest approved submission. Skip unapproved applications."""
    application = upper(drug["application_number"])
    approved = F.filter(
        drug["submissions"],
        lambda submission: upper(submission["submission_status"]) == "AP",
    )
    approval_dates = transform(
        approved["submission_status_date"], lambda text: _parse_date(text, run_date)
    )

    def to_record(product: Column, approval_date: Column) -> Column:
        ingredient = null_to_empty(get(product["active_ingredients"], 0)["name"])
        return _build_record(
            industry_id=concat_ws(
                "-",
                lit("DRUG"),
                application,
                if_empty(product["product_number"], "001"),
            ),
            industry_type=lit(DRUG_MANUFACTURING),
            product_name=if_empty(product["brand_name"], ingredient),
            category=join_non_empty(
                PART_SEPARATOR, application, product["dosage_form"], product["route"]
            ),
            registrant_region=lit(NOT_PUBLIC),
            approval_date=approval_date,
            status=if_empty(product["marketing_status"], "Unknown"),
            source_url=_add_prefix(
                REGISTRY_URL + "drug?ApplNo=", regexp_replace(application, r"\D", "")
            ),
        )

    def build_records(approval_date: Column) -> Column:
        products = F.filter(
            drug["products"], lambda _: (application != "") & approval_date.isNotNull()
        )
        return transform(products, lambda product: to_record(product, approval_date))

    return bind(array_min(approval_dates), build_records)


def _listing_records(listing: Column, run_date: date) -> Column:
    expiry = _parse_date(listing["listing_expiration_date"], run_date)
    product_type = if_empty(listing["product_type"], "Unknown")
    record = _build_record(
        industry_id=_add_prefix("MFG-", listing["product_ndc"]),
        industry_type=lit(DRUG_MANUFACTURING),
        product_name=if_empty(listing["brand_name"], listing["generic_name"]),
        category=join_non_empty(
            PART_SEPARATOR, product_type, listing["marketing_category"]
        ),
        registrant_region=lit(NOT_PUBLIC),
        approval_date=_parse_date(listing["marketing_start_date"], run_date),
        status=when(
            expiry >= run_date, _add_prefix("有效至 ", expiry.cast("string"))
        ).otherwise("目录已过期"),
        source_url=_add_prefix(
            REGISTRY_URL + "listing/", percent_encode(listing["product_ndc"])
        ),
    )
    return array(record)


def _trial_records(trial: Column, run_date: date) -> Column:
    protocol = trial["protocolSection"]
    trial_id = upper(protocol["identificationModule"]["nctId"])
    drugs = F.filter(
        protocol["armsInterventionsModule"]["interventions"],
        lambda item: upper(item["type"]).isin("DRUG", "BIOLOGICAL")
        & (item["name"] != ""),
    )
    phases = protocol["designModule"]["phases"]
    countries = array_distinct(
        array_remove(protocol["contactsLocationsModule"]["locations"]["country"], "")
    )
    record = _build_record(
        industry_id=_add_prefix("RND-", trial_id),
        industry_type=lit(DRUG_RESEARCH),
        product_name=array_join(
            array_distinct(F.slice(drugs["name"], 1, _MAX_LISTED_NAMES)), ";"
        ),
        category=when(
            size(phases) > 0, upper(array_join(phases, PART_SEPARATOR))
        ).otherwise("NA"),
        registrant_region=if_empty(
            array_join(F.slice(countries, 1, _MAX_LISTED_NAMES), PART_SEPARATOR),
            NOT_PUBLIC,
        ),
        approval_date=_parse_date(
            protocol["statusModule"]["startDateStruct"]["date"], run_date
        ),
        status=if_empty(protocol["statusModule"]["overallStatus"], "UNKNOWN"),
        source_url=_add_prefix(REGISTRY_URL + "study/", percent_encode(trial_id)),
    )
    return array(record)


FEEDS = {
    "device": Feed(
        """k_number string, device_name string, advisory_committee_description string, product_code string,
        country_code string, state string, city string, decision_date string, decision_description string""",
        _device_records,
    ),
    "drug": Feed(
        """application_number string,
        submissions array<struct<submission_status string, submission_status_date string>>,
        products array<struct<product_number string, brand_name string, dosage_form string, route string,
                              active_ingredients array<struct<name string>>, marketing_status string>>""",
        _drug_records,
    ),
    "listing": Feed(
        """product_ndc string, product_type string, marketing_category string, listing_expiration_date string,
        brand_name string, generic_name string, marketing_start_date string""",
        _listing_records,
    ),
    "trial": Feed(
        """protocolSection struct<
            identificationModule struct<nctId string>,
            statusModule struct<overallStatus string, startDateStruct struct<date string>>,
            designModule struct<phases array<string>>,
            armsInterventionsModule struct<interventions array<struct<type string, name string>>>,
            contactsLocationsModule struct<locations array<struct<country string>>>>""",
        _trial_records,
    ),
}


def flatten_documents(
    documents: DataFrame, feeds: Sequence[str], run_date: date
) -> DataFrame:
    """Explode the documents of the given feeds into one row per product record, with a 1-based `position`.

    A document without records yields one row with a null position. If its payload is not a JSON object, that
    row is flagged `unreadable` and retains the `payload`. All feeds are read in one scan, and each payload is
    parsed once, using its feed's schema.
    """
    feed_records = first_match(
        (col("feed") == name, _parse_payload_records(name, run_date)) for name in feeds
    )
    parsed = documents.filter(col("feed").isin(*feeds)).withColumn(
        "records", feed_records
    )
    is_unreadable = col("records").isNull()
    flagged = parsed.withColumns(
        {"unreadable": is_unreadable, "payload": when(is_unreadable, col("payload"))}
    )
    return flagged.select(
        "*", posexplode_outer("records").alias("index", "record")
    ).select(
        "document_id",
        (col("index") + 1).alias("position"),
        "feed",
        "record.*",
        "unreadable",
        "payload",
    )


def filter_product_records(flattened: DataFrame) -> DataFrame:
    return flattened.filter(col("position").isNotNull()).drop("unreadable", "payload")


def load_product_records(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Load the product records of all documents. Callers deduplicate, since they can do so on fewer columns."""
    return filter_product_records(
        flatten_documents(
            read_repartitioned(spark, data_dir, "source_documents"), feeds, run_date
        )
    )


def device_records_flatten(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Map device clearances to the common product schema."""
    return (
        load_product_records(spark, data_dir, run_date, ["device"])
        .drop("position", "feed")
        .distinct()
    )


def drug_products_flatten(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flatten approved drug applications to one record per product."""
    return (
        load_product_records(spark, data_dir, run_date, ["drug"])
        .drop("feed")
        .distinct()
    )


def listing_records_flatten(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Map marketed product listings to the common product schema, with their expiry status as of the run date."""
    return (
        load_product_records(spark, data_dir, run_date, ["listing"])
        .drop("position", "feed")
        .distinct()
    )


def trial_records_flatten(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Map clinical trials to the common product schema, using the tested drugs as the product name."""
    return (
        load_product_records(spark, data_dir, run_date, ["trial"])
        .drop("position", "feed")
        .distinct()
    )


@cache
def _parse_payload_records(name: str, run_date: date) -> Column:
    """Parse a feed's payload into records. Cached because the expression is large and shared by the feed's jobs."""
    feed = FEEDS[name]
    parsed = parse_object("payload", feed.schema, leaf=lambda text: squeeze(nfkc(text)))
    return bind(
        parsed,
        lambda document: when(document.isNotNull(), feed.records(document, run_date)),
    )


def _build_record(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in RECORD_FIELDS))


def _add_prefix(prefix: str, text: Column) -> Column:
    return concat(lit(prefix), text)


def _parse_date(text: Column, run_date: date) -> Column:
    return parse_registry_date(text, _FIRST_YEAR, run_date.year + _YEARS_AHEAD)
