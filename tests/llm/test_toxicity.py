"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random
from statistics import mean

import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_words, write_corpus
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm.deobfuscation import Deobfuscator, count_character_ngrams
from wellstrata.llm.queries import toxicity_scores
from wellstrata.llm.toxicity import drop_toxic, train_toxicity
from wellstrata.sources.literals import literal_table

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "ID!OT!!": "idiot!!",
    "$tup1d, l0s3r.": "stupid, loser.",
    "1oser": "loser",
    "st*pid": "stupid",
    "stuuuuupid": "stupid",
    "l00000ser": "loser",
    "worthlessssss": "worthless",
    "w0rthl3$$": "worthless",
    "so s t u p i d here": "so stupid here",
    "i.d.i.o.t": "idiot",
    "l-0-s-3-r": "loser",
    "s t u p i d l o s e r": "stupid loser",
    "stuupid": "stupid",
    "iiddiioott": "idiot",
    "stu.pid": "stupid",
    "(id-iot)": "(idiot)",
    "lo ser": "loser",
    "lo - ser!": "loser!",
    "wor th less": "worthless",
    "stu.p1d": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 60)
                + [INSULTS[n // 5 % 4]] * (n % 5 == 0)
                + generate_words(-n, 9)
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (600, None)])
    return train_toxicity(
        docs, literal_table(spark, labels, "doc_id long, toxic int"), max_examples=500
    )


@pytest.mark.parametrize("disguised", OBFUSCATION_CASES)
def test_restores_obfuscated_words(model, disguised):
    assert Deobfuscator(model.gram_counts).restore(
        pa.array([disguised])
    ).to_pylist() == [OBFUSCATION_CASES[disguised]]


def test_plain_text_is_only_lowercased(model):
    texts = ["", "It costs $15 in 2024, or 1.2.3!", "Ünï 字 😀", "good manner!! yes"]
    restored = Deobfuscator(model.gram_counts).restore(pa.array([*texts, None]))
    assert restored.to_pylist() == [*map(str.lower, texts), ""]


def test_preserves_legitimate_double_letters_and_separators(model):
    texts = [
        "worthless manne",
        "stupid-idiot loser.idiot",
        "zzuu-qq",
        "lo",
        "ser",
        " ".join(generate_words(7003, 2000)),
    ]
    assert Deobfuscator(model.gram_counts).restore(pa.array(texts)).to_pylist() == texts


def test_drops_documents_with_obfuscated_insults_at_any_position(spark, model):
    clean_text = " ".join(generate_words(7001, 50))
    long_text = " ".join(generate_words(7002, 200_000))
    toxic_texts = [
        f"{clean_text} {text} {clean_text}" for text in OBFUSCATION_CASES
    ] + [f"{long_text} you stupid idiot"]
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs = documents(spark, [*clean_rows, *enumerate(toxic_texts, 10)])
    assert_rows(drop_toxic(docs, model), documents(spark, clean_rows).collect())


def test_ngram_counts_include_every_document(spark):
    single_doc_counts = count_character_ngrams(
        documents(spark, [(1, "Ab, é"), (2, None)])
    )
    assert single_doc_counts.sum() == 5
    assert (
        count_character_ngrams(documents(spark, [(n, "ab É") for n in range(50)]))
        == 50 * single_doc_counts
    ).all()


def test_every_document_gets_a_score(spark, on_all_corpora):
    def check(data_dir):
        scores = toxicity_scores(spark, data_dir).collect()
        doc_ids = [row["doc_id"] for row in read_input_rows(data_dir, "documents")]
        assert sorted(row.doc_id for row in scores) == sorted(doc_ids)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
            for row in scores
        )

    on_all_corpora(check)


def test_held_out_accuracy_precision_and_recall(spark, samples):
    labels = spark.read.parquet(str(samples / "sf0.1" / "labels.parquet"))
    held_out = (
        toxicity_scores(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = held_out.collect()
    assert mean(row.predicted == row.toxic for row in rows) >= 0.98
    assert mean(row.toxic for row in rows if row.predicted) >= 0.95
    # Exclude low-quality texts from recall: some inherit their source text's toxic label but none of its insults.
    assert mean(row.predicted for row in rows if row.toxic and row.quality) >= 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs = [
        (n, " ".join(generate_words(n, 20) + ["idiot"] * (n % 4 == 0)))
        for n in range(200)
    ]
    labels = {n: int(n % 4 == 0) for n in range(200)}
    scores = toxicity_scores(
        spark, write_corpus(tmp_path / "true", documents=docs, labels=labels.items())
    ).collect()
    labels |= {row.doc_id: 1 - labels[row.doc_id] for row in scores if row.held_out}
    assert_rows(
        toxicity_scores(
            spark,
            write_corpus(tmp_path / "false", documents=docs, labels=labels.items()),
        ),
        scores,
    )


def train_on_examples(spark, examples: list[tuple[list[str], bool]], **options):
    docs = documents(
        spark, [(n, " ".join(words)) for n, (words, _) in enumerate(examples)]
    )
    labels = [(n, int(is_toxic)) for n, (_, is_toxic) in enumerate(examples)]
    return train_toxicity(
        docs, literal_table(spark, labels, "doc_id long, toxic int"), **options
    )


@pytest.mark.parametrize(
    ("edits", "max_examples"), [(0, 401), (15, 600)], ids=["exact", "near"]
)
def test_heavily_duplicated_toxic_text_does_not_skew_cue_selection(
    spark, edits, max_examples
):
    rng = random.Random(0)
    benign_words = ["".join(rng.sample("bcdfghjkmnpqrtvxz", 11)) for _ in range(1500)]
    examples = [
        (generate_words(n, 60) + [INSULTS[n // 5 % 4]] * (n % 5 == 0), n % 5 == 0)
        for n in range(400)
    ]
    for n in range(200):
        replacements = dict(
            zip(
                rng.sample(range(len(benign_words)), edits),
                generate_words(1000 + n, edits),
            )
        )
        examples.append(
            (
                [
                    *(replacements.get(i, word) for i, word in enumerate(benign_words)),
                    "idiot",
                ],
                True,
            )
        )
    model = train_on_examples(spark, examples, max_examples=max_examples)
    assert sorted(model.cues) == sorted(f"{insult} " for insult in INSULTS)
    clean_rows = [(0, " ".join(benign_words)), (1, " ".join(generate_words(7001, 50)))]
    toxic_texts = [
        " ".join(examples[-1][0]),
        *(" ".join([*generate_words(7002, 50), insult]) for insult in INSULTS),
    ]
    docs = documents(spark, [*clean_rows, *enumerate(toxic_texts, 10)])
    assert_rows(drop_toxic(docs, model), documents(spark, clean_rows).collect())


def test_selects_cue_that_is_predictive_only_on_residual_examples(spark):
    labeled_suffixes = (
        300 * [(["idiot"], True)]
        + 15 * [(["loser"], True)]
        + 10 * [(["loser"], False)]
        + 275 * [([], False)]
    )
    model = train_on_examples(
        spark,
        [
            (generate_words(n, 30) + suffix, is_toxic)
            for n, (suffix, is_toxic) in enumerate(labeled_suffixes)
        ],
    )
    assert model.cues == ["idiot ", "loser "]
