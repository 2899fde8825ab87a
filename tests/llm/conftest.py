"""Fixture for the input datasets used to cross-check every corpus query."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents, write_corpus
from wellstrata.session import run_concurrently


@pytest.fixture(scope="session")
def on_all_corpora(spark, samples, tmp_path_factory):
    """Return a function that runs `check(data_dir)` concurrently on sample, edge-case and empty tables."""
    docs = make_edge_case_documents()
    urls = [
        None,
        "",
        "https://site.example/a b\r\nInjected: 1",
        "https://site.example/字",
    ]
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *2 * ["é" * 500, "e" * 999, "\r\n\r\nWARC/1.1\r\n\r\n" * 100],
    ]
    edge_case_vectors = [
        None,
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [np.nan] * 4,
        [np.inf, 1.0, 1.0, 1.0],
        *8 * [[1.0] * 4],
    ]
    vectors = [
        *edge_case_vectors,
        *np.random.default_rng(0).normal(size=(30, 4)).tolist(),
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=docs,
        labels=[(doc_id, [0, 1, None][n % 3]) for n, (doc_id, *_) in enumerate(docs)],
        pages=[(n, urls[n % 4], html) for n, html in enumerate(html_bodies)],
        embeddings=[(25 * n, vector) for n, vector in enumerate(vectors)],
    )
    data_dirs = [
        str(samples / "sf0.01"),
        edge_case_dir,
        write_corpus(tmp_path_factory.mktemp("empty")),
    ]

    def run(check: Callable[[str], None]) -> None:
        run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))

    return run
