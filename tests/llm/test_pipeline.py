"""End-to-end tests that run each stage on the previous stage's output. The toxic texts and duplicates are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, generate_words, write_corpus
from wellstrata.llm.queries import read_input
from wellstrata.session import run_concurrently
from wellstrata.sources.scratch import materialize


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(n, " ".join(generate_words(n, 80)), "ab"[n % 2]) for n in range(100)]
    toxic = [
        (n, " ".join([*generate_words(n, 80), "idiot"]), "a") for n in range(100, 130)
    ]
    edge_cases = [
        clean[2],
        (200, clean[0][1], "a"),
        (201, clean[1][1] + " more", "b"),
        (202, None, None),
        (203, "", None),
    ]
    labels = [(n, int(n >= 100)) for n in range(125)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*clean, *toxic, *edge_cases, (None, "no id", "a")],
        labels=labels,
    )

    docs, id_counts_by_stage = read_input(spark, data_dir, "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        id_counts_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert id_counts_by_stage["toxicity"] == Counter(
        [*range(100), 2, 200, 201, 202, 203, None]
    )
    assert id_counts_by_stage["exact_dedup"] == Counter([*range(1, 100), 200, 201, 203])
    assert id_counts_by_stage["near_dedup"] == Counter([*range(1, 100), 200, 203])
    assert id_counts_by_stage["mixing"] == Counter(
        {n: 2 - n % 2 for n in [*range(1, 100), 200]} | {203: 0}
    )
    assert id_counts_by_stage["packing"] == id_counts_by_stage["mixing"]


def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path):
    def count_output_pieces(name: str, rows: list[tuple]) -> int:
        return corpus_pipeline.run(
            spark, write_corpus(tmp_path / name, documents=rows)
        ).count()

    edge_case_count, empty_count = run_concurrently(
        spark,
        lambda: count_output_pieces("odd", 2 * make_edge_case_documents()),
        lambda: count_output_pieces("empty", []),
    )
    assert edge_case_count > 0 and empty_count == 0
