"""Helpers for building small test corpora. All texts, addresses and toxic examples are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from wellstrata.llm.queries import TOKENIZER_FILE
from wellstrata.llm.tokenizing import get_tokenizer_path
from wellstrata.sources.literals import literal_table

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}
# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row key size place range serial shard slot digest root hub cell bucket rank length ids copies copy content choice "
    "score toxic payload page lines vector segment block count target _id _salt _slot a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 字 😀",
    "a\x00b <|endoftext|> c",
    "x" * 70_000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = (
        "ba den fo gar he ki lu man ne or pa qui re sta te un ve wo ya zel".split()
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return each edge-case text twice, one very long text and regular texts, with unique ids and some null sources."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 30_000)),
        *(" ".join(generate_words(n, 7 * n)) for n in range(1, 40)),
    ]
    return [
        (3 * n - 10, text, ["b", "a", None, "É"][n % 4]) for n, text in enumerate(texts)
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to `data_dir` with `CLASHING_COLUMNS` added and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CLASHING_COLUMNS:
            if column not in schema.names:
                table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows, with `CLASHING_COLUMNS` added."""
    df = literal_table(
        spark,
        [(*row, "a")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def load_reference_tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
