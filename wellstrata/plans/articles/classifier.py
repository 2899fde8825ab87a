"""Text classifier that predicts the content type of articles whose type is missing or unknown.

The model is naive Bayes over character bigrams, which need no word segmentation. It consists of counts, so one
aggregation trains the models of all cross-validation folds: a fold's model is the total minus its own counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_extract_all,
    struct,
    when,
)

from wellstrata.functions.text import clean_text
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import (
    frees_stages,
    materialize_counted,
    resolve_output_folder,
)
from wellstrata.sources.sinks import write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import CONTENT_TYPES

FOLDS = 5
# Character bigrams are hashed into this many features, which caps the broadcast model at about 40 MB.
FEATURES = 2**18
# Additive smoothing: each feature gets this class-neutral pseudocount, so rare features carry little weight.
SMOOTHING = 30
# Fixed-point units per nat. Scores are summed as integers, which makes them independent of row order.
_SCORE_UNITS = 1_000_000


def predict_types(articles: DataFrame) -> DataFrame:
    """Return `(line_no, label, predicted_type)` for each article with a title.

    Folds are assigned by title hash, so neither an article nor its duplicates leak into its model's training data.
    """
    documents = articles.select(
        LINE_NO,
        when(col("content_type").isin(*CONTENT_TYPES), col("content_type")).alias(
            "label"
        ),
        clean_text("title").alias("title"),
        clean_text("summary").alias("summary"),
    ).filter(col("title") != "")
    bigrams = regexp_extract_all(
        concat_ws(" ", "title", "summary"), lit("(?s)(?=(..))."), 1
    )
    features = (
        documents.withColumn("fold", pmod(F.hash("title"), FOLDS))
        .select(LINE_NO, "label", "fold", explode(bigrams).alias("pair"))
        .withColumn("feature", pmod(F.hash("pair"), FEATURES))
    )

    model, priors = _train_fold_models(features.filter(col("label").isNotNull()))
    weighted = features.join(broadcast(model), "feature", "left")

    def score(type_index: int) -> Column:
        slot = col("fold") * len(CONTENT_TYPES) + type_index
        return lit(priors)[slot] + coalesce(F.sum(col("weights")[slot]), lit(0))

    best = greatest(
        *(
            struct(score(i).alias("score"), lit(t).alias("type"))
            for i, t in enumerate(CONTENT_TYPES)
        )
    )
    return (
        weighted.groupBy(LINE_NO, "label", "fold")
        .agg(best["type"].alias("predicted_type"))
        .drop("fold")
    )


@frees_stages
def article_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each article's content type from its title and summary; held-out accuracy goes to `accuracy.json`."""
    label = col("label")
    predictions, counts = materialize_counted(
        predict_types(read_repartitioned(spark, data_dir, "portal_articles")),
        "article-types",
        **{name: count_if(label == name) for name in CONTENT_TYPES},
        **{
            f"{name}_right": count_if((label == name) & (col("predicted_type") == name))
            for name in CONTENT_TYPES
        },
    )
    report = {
        name: {
            "labelled": counts[name],
            "accuracy": (
                counts[f"{name}_right"] / counts[name] if counts[name] else None
            ),
        }
        for name in CONTENT_TYPES
    }
    write_report(
        spark,
        join_path(
            resolve_output_folder(spark, output_dir, "article-types"), "accuracy.json"
        ),
        report,
    )
    return predictions


def _train_fold_models(features: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the `(feature, weights)` model and the log priors, with one weight and prior per fold and type."""
    slots = [(fold, label) for fold in range(FOLDS) for label in CONTENT_TYPES]

    def count_outside_fold(fold: int, label: str) -> Column:
        is_training_row = (col("fold") != fold) & (col("label") == label)
        return F.sum(when(is_training_row, col("count")).otherwise(0)).alias(
            f"{label}{fold}"
        )

    feature_counts = features.groupBy("feature", "fold", "label").count()
    training = feature_counts.groupBy("feature").agg(
        *(count_outside_fold(*slot) for slot in slots)
    )
    training, totals = materialize_counted(
        training, "type-counts", **{c: F.sum(c) for c in training.columns[1:]}
    )

    def class_prior(fold: int, label: str) -> float:
        return (totals[f"{label}{fold}"] + 1) / sum(
            totals[f"{other}{fold}"] + 1 for other in CONTENT_TYPES
        )

    def feature_weight(fold: int, label: str) -> Column:
        """Return the scaled log lift: how often the feature occurs with this type, relative to the type's prior."""
        feature_total = sum(col(f"{other}{fold}") for other in CONTENT_TYPES)
        lift = (col(f"{label}{fold}") / class_prior(fold, label) + SMOOTHING) / (
            feature_total + SMOOTHING
        )
        return (log(lift) * _SCORE_UNITS).cast("int")

    model = training.select(
        "feature", array(*(feature_weight(*slot) for slot in slots)).alias("weights")
    )
    return model, [int(math.log(class_prior(*slot)) * _SCORE_UNITS) for slot in slots]
