"""Document-level toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by `deobfuscation`. The classifier then matches cues: words and word prefixes learned from
labelled documents. A logistic regression combines the maximum cue strength, the total strength and the cue density,
so one clear insult counts in a text of any length, while an ambiguous word needs supporting evidence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    sqrt,
    xxhash64,
)

from wellstrata.llm.batches import (
    WorkerSingleton,
    binary_array,
    map_slices,
    text_slices,
    use_small_batches,
)
from wellstrata.llm.deobfuscation import Deobfuscator, count_character_ngrams
from wellstrata.llm.documents import select_ids_and_texts, text_or_empty
from wellstrata.llm.minhash import MinHash
from wellstrata.sources.scratch import frees_stages, materialize

Tallies = TypeVar("Tallies", np.ndarray, Column)

_PREFIX_LENGTHS = range(3, 11)
_MIN_TOXIC_EXAMPLES = 3
# Minimum gain in label log-likelihood for a cue to be selected.
_MIN_GAIN = 7.0
# Minimum toxic rate of a high-precision cue, and the co-occurrence rate that marks a cue as part of a copied passage.
_SURE_SHARE, _COPIED_SHARE = 0.85, 0.85
_CONCLUSIVE_TOXIC_RATE = 0.98
_RIDGE_PENALTY = 0.1
# Examples with the same label are near-duplicates if at least this fraction of their MinHash values match.
_NEAR_DUPLICATE_THRESHOLD = 0.5
# Weights are quantized to multiples of this, so their sums are exact regardless of summation order.
_WEIGHT_UNIT = 2.0**-30


@dataclass(frozen=True)
class CueOccurrences:
    """Sparse occurrence counts with one entry per (text, cue) pair, plus the word count of each text."""

    text: np.ndarray
    cue: np.ndarray
    count: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class TrainingExamples:
    """The labelled `rows`, with their labels and sample weights ordered by document id."""

    rows: DataFrame
    doc_ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `cues` are word prefixes, or whole words if they end in a space. `strengths` are in nats."""

    gram_counts: np.ndarray
    cues: list[str]
    strengths: np.ndarray
    coefficients: np.ndarray

    def scorer(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that `text` is toxic. Null and empty texts score like any text without cues."""
        use_small_batches(spark)
        deobfuscator = WorkerSingleton(spark, Deobfuscator, self.gram_counts)
        cues = pa.array(self.cues, pa.string())
        strengths = self.strengths
        coefficients = self.coefficients

        def score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for part in text_slices(texts):
                _, occurrences = _find_cues(
                    deobfuscator.get().restore(texts[part]), cues
                )
                scores[part] = _predict_probabilities(
                    _build_features(occurrences, strengths), coefficients
                )
            return pa.array(scores)

        return arrow_udf(score, "double")(text)


def deobfuscate_text(
    spark: SparkSession, ngram_counts: np.ndarray, text: Column
) -> Column:
    """Lowercase `text` and restore its obfuscated words. Null becomes an empty string."""
    use_small_batches(spark)
    deobfuscator = WorkerSingleton(spark, Deobfuscator, ngram_counts)

    def restore(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                texts[:0],
                *(
                    deobfuscator.get().restore(texts[part])
                    for part in text_slices(texts)
                ),
            ]
        )

    return arrow_udf(restore, "string")(text)


@frees_stages
def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Build the character n-gram model from all `docs`, and fit the classifier on those with a `toxic` label.

    Identical texts with the same label are deduplicated, and near-duplicates share the weight of one example. At most
    `max_examples` are sampled, by a hash of their id. Null labels are ignored; for duplicate ids, the maximum label
    and text are used. Without toxic examples, as in an empty table, no text scores as toxic. Extra columns are
    ignored.
    """
    ngram_counts = count_character_ngrams(docs)
    texts = select_ids_and_texts(docs)
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    content_hashes = texts.groupBy("doc_id").agg(
        sort_array(collect_set(xxhash64("text"))).alias("content")
    )
    deduplicated = (
        doc_labels.join(content_hashes, "doc_id")
        .groupBy("content", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled = (
        deduplicated.drop("content")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    deobfuscated = deobfuscate_text(docs.sparkSession, ngram_counts, col("text"))
    examples = _compute_sample_weights(
        materialize(labelled.withColumn("text", deobfuscated), "toxicity-examples")
    )
    candidates, occurrences, strengths = _run_sequential_covering(examples)
    strengths = _add_high_precision_cues(strengths, occurrences, examples, candidates)
    selected = np.flatnonzero(strengths)
    coefficients = _fit_logistic(
        _build_features(occurrences, strengths), examples.toxic, examples.weights
    )
    return ToxicityModel(
        ngram_counts,
        [candidates[index] for index in selected],
        strengths[selected],
        coefficients,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, with all their columns. Rows are scored independently."""
    return docs.filter(model.scorer(docs.sparkSession, text_or_empty()) < threshold)


def _find_cues(
    texts: pa.Array, cues: pa.Array | None = None
) -> tuple[pa.Array, CueOccurrences]:
    """Count occurrences of `cues` in deobfuscated `texts`. Defaults to every word and word prefix in the texts."""
    words = pc.split_pattern(
        pc.replace_substring_regex(texts.cast(pa.string()), r"[^\pL\pM ]+ ?", " "), " "
    )
    encoded = words.flatten().dictionary_encode()
    whole_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    eligible_ids = [
        np.flatnonzero(lengths > length) for length in (0, *_PREFIX_LENGTHS)
    ]
    prefixes = (
        pc.utf8_slice_codeunits(whole_words.take(ids), 0, end)
        for ids, end in zip(eligible_ids[1:], _PREFIX_LENGTHS)
    )
    terms = pa.concat_arrays([whole_words.take(eligible_ids[0]), *prefixes])
    cues = terms.unique() if cues is None else cues

    cues_by_word = np.full((len(lengths), len(eligible_ids)), -1, np.int32)
    term_columns = np.repeat(
        np.arange(len(eligible_ids)), [len(ids) for ids in eligible_ids]
    )
    cues_by_word[np.concatenate(eligible_ids), term_columns] = (
        pc.index_in(terms, cues).fill_null(-1).to_numpy()
    )
    word_ids = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(words).to_numpy()
    match_positions = np.flatnonzero((cues_by_word.max(axis=1) >= 0)[word_ids])
    cue_ids = cues_by_word[word_ids[match_positions]]
    pairs, counts = np.unique(
        (text_ids[match_positions, None] << 32 | cue_ids)[cue_ids >= 0],
        return_counts=True,
    )
    word_counts = np.bincount(text_ids[lengths[word_ids] > 0], minlength=len(texts))
    return cues, CueOccurrences(pairs >> 32, pairs & 0xFFFFFFFF, counts, word_counts)


def _compute_sample_weights(rows: DataFrame) -> TrainingExamples:
    """Give each near-duplicate group a total weight of one, so that duplicating a text does not create spurious cues."""
    minhash = MinHash()
    num_hashes = minhash.bands * minhash.band_rows

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = minhash.signatures(*minhash.shingle_sets(batch["text"]))
        packed = binary_array(
            signatures.ravel(), num_hashes * np.arange(len(batch) + 1)
        )
        return pa.record_batch(
            [batch["doc_id"], batch["toxic"], packed], ["doc_id", "toxic", "signature"]
        )

    table = (
        map_slices(
            rows, compute_signatures, "doc_id long, toxic boolean, signature binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(
        -1, num_hashes
    )
    toxic = table["toxic"].to_numpy()
    groups = _group_near_duplicates(
        signatures, minhash.band_keys(signatures) ^ toxic[:, None]
    )
    weights = np.ceil(1 / np.bincount(groups)[groups] / _WEIGHT_UNIT) * _WEIGHT_UNIT
    return TrainingExamples(rows, table["doc_id"].to_numpy(), toxic, weights)


def _group_near_duplicates(signatures: np.ndarray, band_keys: np.ndarray) -> np.ndarray:
    """Return each example's union-find root, merging it with the first example in each of its LSH buckets if similar."""
    parents = list(range(len(signatures)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for keys in band_keys.T:
        _, first, bucket = np.unique(keys, return_index=True, return_inverse=True)
        later = np.flatnonzero(first[bucket] != np.arange(len(keys)))
        earlier = first[bucket[later]]
        is_similar = (signatures[later] == signatures[earlier]).mean(
            axis=1
        ) >= _NEAR_DUPLICATE_THRESHOLD
        for pair in zip(earlier[is_similar].tolist(), later[is_similar].tolist()):
            low, high = sorted(map(find_root, pair))
            parents[high] = low
    return np.fromiter(map(find_root, range(len(parents))), np.int64)


def _run_sequential_covering(
    examples: TrainingExamples,
) -> tuple[list[str], CueOccurrences, np.ndarray]:
    """Return the candidate cues, their occurrences and their strengths after sequential covering.

    A term may become significant only after more frequent cues have covered their examples, so terms are recounted
    over the uncovered examples until no new one reaches the minimum gain.
    """
    candidates = _find_candidate_cues(examples, examples.weights)
    strengths = np.zeros(0)
    while True:
        occurrences = _collect_cue_occurrences(examples.rows, candidates)
        strengths, uncovered = _select_cues(
            np.pad(strengths, (0, len(candidates) - len(strengths))),
            occurrences,
            examples,
        )
        known_cues = set(candidates)
        next_candidates = _find_candidate_cues(
            examples, examples.weights * uncovered, only_useful=True
        )
        if known_cues.issuperset(next_candidates):
            return candidates, occurrences, strengths
        candidates += [cue for cue in next_candidates if cue not in known_cues]


def _find_candidate_cues(
    examples: TrainingExamples, weights: np.ndarray, only_useful: bool = False
) -> list[str]:
    """Return the terms overrepresented in toxic examples under `weights`, most significant first, then longest."""
    doc_ids = examples.doc_ids
    base_rate = _base_rate(examples.toxic, weights)
    if weights[examples.toxic].sum() < _MIN_TOXIC_EXAMPLES:
        return []

    def count_cues(batch: pa.RecordBatch) -> pa.RecordBatch:
        cues, occurrences = _find_cues(batch["text"])
        batch_weights = weights[np.searchsorted(doc_ids, batch["doc_id"].to_numpy())]
        toxic_weights = batch_weights * batch["toxic"].to_numpy(zero_copy_only=False)
        counts = (
            np.bincount(occurrences.cue, w[occurrences.text], len(cues)).astype(float)
            for w in (batch_weights, toxic_weights)
        )
        return pa.record_batch(
            [cues.cast(batch["text"].type), *counts], ["cue", "texts", "toxic"]
        )

    partial_counts = map_slices(
        examples.rows, count_cues, "cue string, texts double, toxic double"
    )
    totals = partial_counts.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    total_count = col("texts")
    doubled_odds_rate = 2 * base_rate / (1 + base_rate)
    candidates = totals.filter(
        toxic_count
        >= greatest(doubled_odds_rate * total_count, lit(_MIN_TOXIC_EXAMPLES))
    )
    if only_useful:
        candidates = candidates.filter(
            _log_likelihood_gain(toxic_count, total_count, base_rate, F.log)
            >= _MIN_GAIN
        )
    scored = candidates.withColumns(
        {
            "surprise": (toxic_count - base_rate * total_count) / sqrt(total_count),
            "length": F.length("cue"),
        }
    )
    order = [("surprise", "descending"), ("length", "descending"), ("cue", "ascending")]
    return scored.toArrow().sort_by(order)["cue"].to_pylist()


def _collect_cue_occurrences(rows: DataFrame, candidates: list[str]) -> CueOccurrences:
    """Collect each example's candidate occurrences to the driver. The number of examples is bounded."""
    cues = pa.array(candidates, pa.string())

    def find_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, occurrences = _find_cues(batch["text"], cues)
        offsets = np.searchsorted(occurrences.text, np.arange(len(batch) + 1))
        lists = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (occurrences.cue, occurrences.count)
        )
        return pa.record_batch(
            [batch["doc_id"], occurrences.words, *lists],
            ["doc_id", "words", "cue", "count"],
        )

    schema = "doc_id long, words long, cue array<int>, count array<int>"
    table = map_slices(rows, find_occurrences, schema).toArrow().sort_by("doc_id")
    entries = (
        pc.list_parent_indices(table["cue"]),
        pc.list_flatten(table["cue"]),
        pc.list_flatten(table["count"]),
    )
    return CueOccurrences(*(column.to_numpy() for column in (*entries, table["words"])))


def _select_cues(
    strengths: np.ndarray, occurrences: CueOccurrences, examples: TrainingExamples
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select the cue that best explains the uncovered examples, until none qualifies (sequential covering).

    Resumes from `strengths` and assigns each selected cue the strength `-log(1 - p)`, where p is the toxic rate of the
    examples it newly covers. Returns the updated strengths and a mask of the examples still uncovered.
    """
    strengths = strengths.copy()
    uncovered = np.ones(len(examples.toxic), bool)
    uncovered[occurrences.text[strengths[occurrences.cue] > 0]] = False
    while True:
        uncovered_pairs = uncovered[occurrences.text]
        cue_ids = occurrences.cue[uncovered_pairs]
        text_ids = occurrences.text[uncovered_pairs]
        weights = examples.weights[text_ids]
        toxic_weights = weights * examples.toxic[text_ids]
        toxic_count = np.bincount(cue_ids, toxic_weights, len(strengths))
        total_count = np.bincount(cue_ids, weights, len(strengths))
        toxic_rate = _smoothed_toxic_rate(toxic_count, total_count)
        base_rate = _base_rate(examples.toxic, examples.weights * uncovered)
        gain = _log_likelihood_gain(toxic_count, total_count, base_rate, np.log)
        eligible = (
            (gain >= _MIN_GAIN)
            & (toxic_count >= _MIN_TOXIC_EXAMPLES)
            & (toxic_rate > base_rate)
        )
        if not eligible.any():
            return strengths, uncovered
        # Reward repetition: abusive words tend to recur within a text, whereas incidental words do not.
        repetition_bonus = np.bincount(
            cue_ids,
            toxic_weights * np.log(occurrences.count[uncovered_pairs]),
            len(strengths),
        )
        best = np.argmax(np.where(eligible, gain + repetition_bonus, 0))
        strengths[best] = -np.log1p(-toxic_rate[best])
        uncovered[occurrences.text[occurrences.cue == best]] = False


def _base_rate(toxic: np.ndarray, weights: np.ndarray) -> float:
    return float((weights[toxic].sum() + 0.5) / (weights.sum() + 1))


def _smoothed_toxic_rate(toxic_count: Tallies, total_count: Tallies) -> Tallies:
    return (toxic_count + 0.5) / (total_count + 1.5)


def _log_likelihood_gain(
    toxic_count: Tallies,
    total_count: Tallies,
    base_rate: float,
    log: Callable[[Tallies], Tallies],
) -> Tallies:
    """Return the log-likelihood gain from using the examples' own smoothed toxic rate instead of `base_rate`."""
    toxic_rate = _smoothed_toxic_rate(toxic_count, total_count)
    return toxic_count * log(toxic_rate / base_rate) + (
        total_count - toxic_count
    ) * log((1 - toxic_rate) / (1 - base_rate))


def _add_high_precision_cues(
    strengths: np.ndarray,
    occurrences: CueOccurrences,
    examples: TrainingExamples,
    cues: list[str],
) -> np.ndarray:
    """Add cues that rarely occur in non-toxic examples, but that covering skipped because they never occur alone.

    Rare words from a frequently quoted toxic passage look the same, but are excluded because they always co-occur.
    """
    terms = np.array(cues, np.dtypes.StringDType())
    strengths = strengths.copy()
    weights = examples.weights[occurrences.text]
    total_count = np.bincount(occurrences.cue, weights, len(cues))
    toxic_rate = _smoothed_toxic_rate(
        np.bincount(
            occurrences.cue, weights * examples.toxic[occurrences.text], len(cues)
        ),
        total_count,
    )
    for cue_id in np.flatnonzero(toxic_rate >= _SURE_SHARE):
        if not strengths[cue_id]:
            same_word = np.strings.startswith(
                terms, cues[cue_id]
            ) | np.strings.startswith(terms[[cue_id]], terms)
            if strengths[same_word & (toxic_rate >= _SURE_SHARE)].any():
                continue
            in_same_text = np.isin(
                occurrences.text, occurrences.text[occurrences.cue == cue_id]
            )
            cooccurrence_counts = np.bincount(
                occurrences.cue[in_same_text], weights[in_same_text], len(cues)
            )
            if (
                cooccurrence_counts[~same_word] >= _COPIED_SHARE * total_count[cue_id]
            ).any():
                continue
        strengths[cue_id] = -np.log1p(-toxic_rate[cue_id])
    return strengths


def _build_features(occurrences: CueOccurrences, strengths: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, maximum cue strength, log total strength and log strength per 1000 words."""
    max_strength = np.zeros(len(occurrences.words))
    np.maximum.at(max_strength, occurrences.text, strengths[occurrences.cue])
    total = np.bincount(
        occurrences.text,
        strengths[occurrences.cue] * occurrences.count,
        len(occurrences.words),
    )
    density = 1000 * total / np.maximum(occurrences.words, 1)
    return np.column_stack(
        [np.ones(len(total)), max_strength, np.log1p(total), np.log1p(density)]
    )


def _predict_probabilities(
    features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Apply the regression, using a conclusive cue's toxic rate as a lower bound so other text cannot dilute it."""
    max_cue_rate = -np.expm1(-features[:, 1])
    probabilities = _sigmoid((features * coefficients).sum(axis=1))
    return np.maximum(
        probabilities, max_cue_rate * (max_cue_rate >= _CONCLUSIVE_TOXIC_RATE)
    )


def _fit_logistic(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with a ridge penalty. One synthetic non-toxic example without cues handles empty input."""
    features = np.vstack([features, np.eye(1, features.shape[1])])
    toxic = np.append(toxic, False)
    weighted = features.T * np.append(weights, 1)
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            weighted * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, weighted @ (toxic - probabilities) - _RIDGE_PENALTY * coefficients
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
