"""The streams keep their tables current batch by batch, whatever arrives late and wherever they are stopped."""

import re
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import assert_rows
from tests.support.examples import article, indicator_row, weather_response
from tests.support.tables import make_arrow_table, write_csv_input
from wellstrata import streaming
from wellstrata.sources import storage
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import InputError
from wellstrata.streaming import articles
from wellstrata.streaming.arrivals import read_table_as_stream
from wellstrata.streaming.upsert_table import UpsertTable

# Per stream: its input, the columns to look at, and three deliveries with the expected table after each.
SCENARIOS = {
    streaming.stream_indicator_upsert: (
        "health_statistics",
        ["indicator_value", "unit", "versions"],
        [
            ([indicator_row("1", line_no=5, unit="‰")], [(1.0, "‰", 1)]),
            (
                [indicator_row("2", line_no=9), indicator_row("--", line_no=10)],
                [(2.0, None, 2)],
            ),
            ([indicator_row("3", line_no=7)], [(2.0, None, 3)]),
        ],
    ),
    streaming.stream_article_monthly: (
        "portal_articles",
        ["publish_month", "content_type", "article_total", "source_count"],
        [
            ([article("a", line_no=5)], [("2024-01", "news", 1, 1)]),
            (
                [
                    article(
                        "a", line_no=3, publish_date="2020-2-2", content_type="policy"
                    )
                ],
                [("2020-02", "policy", 1, 1)],
            ),
            (
                [article("a", line_no=1), article("b", line_no=2, source="乙报")],
                [("2024-01", "news", 2, 2)],
            ),
        ],
    ),
    streaming.stream_weather_monthly: (
        "weather_responses",
        ["temperature", "precipitation", "hours"],
        [
            (
                [
                    weather_response(
                        {"2025-07-01T00:00": 10.0, "2025-07-02T00:00": 30.0},
                        response_id=2,
                    )
                ],
                [(20.0, 40.0, 2)],
            ),
            (
                [weather_response({"2025-07-01T00:00": None}, response_id=3)],
                [(30.0, 30.0, 2)],
            ),
            (
                [
                    weather_response(
                        {"2025-07-02T00:00": 9.0, "2025-07-02T01:00": 2.0},
                        retrieved_at=datetime(2026, 1, 1),
                    )
                ],
                [(16.0, 32.0, 3)],
            ),
        ],
    ),
}


def write_input_batch(data_dir: Path, table: str, rows: list[dict]) -> None:
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"delivery-{len(list(folder.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", SCENARIOS, ids=lambda job: job.__name__)
def test_late_deliveries_and_a_stop_in_mid_batch(spark, monkeypatch, tmp_path, job):
    table, columns, deliveries = SCENARIOS[job]
    run = partial(job, spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_small_file = storage.write_small_file

    def commit_and_stop(session, path, text):
        write_small_file(session, path, text)
        if "_commits" in path:
            raise RuntimeError("stopped on purpose")

    for number, (rows, expected) in enumerate(deliveries):
        write_input_batch(tmp_path / "in", table, rows)
        if number == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(storage, "write_small_file", commit_and_stop)
                run()
        assert_rows(run().select(*columns), expected)


def test_a_single_file_is_streamed_in_batches_and_only_once(spark, inputs, tmp_path):
    data_dir = inputs(
        health_statistics=[indicator_row(str(value)) for value in range(40)]
    )
    for _ in range(2):
        current = streaming.stream_indicator_upsert(
            spark, data_dir, tmp_path, batches=4
        )
        assert_rows(current.select("indicator_value", "versions"), [(39.0, 40)])
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 4
    with pytest.raises(InputError, match="has changed"):
        streaming.stream_indicator_upsert(
            spark, inputs(health_statistics=[indicator_row()]), tmp_path
        )


def test_compaction_keeps_the_winners_and_gets_rarer(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"], compact_every=2
    )
    keys, expected = count(), {}
    for batch_id, size in enumerate([500, 20_000, 10, 10, 10, 10]):
        batch = {0: batch_id, **{next(keys): batch_id for _ in range(size)}}
        table.upsert(
            literal_table(spark, batch.items(), "key int, value int").coalesce(1),
            batch_id,
        )
        expected.update(batch)
    assert_rows(table.read(), expected.items())
    assert [path.name for path in tmp_path.glob("*-full")] == ["00000003-full"]


def test_a_changed_delivery_of_equal_size_is_refused(spark, tmp_path):
    def stream(value: str) -> None:
        row = indicator_row(value, unit="", source_url="", retrieved_date="")
        write_csv_input(
            tmp_path / "in" / "health_statistics.csv", list(row), [row.values()]
        )
        read_table_as_stream(
            spark, str(tmp_path / "in"), "health_statistics", str(tmp_path / "out"), 1
        )

    stream("11.5")
    stream("11.5")
    with pytest.raises(InputError, match="has changed"):
        stream("99.9")


def test_a_rewritten_file_of_a_folder_is_refused(spark, tmp_path):
    write_input_batch(tmp_path, "portal_articles", [article("a")])
    read_table_as_stream(
        spark, str(tmp_path), "portal_articles", str(tmp_path / "out"), 1
    )
    pq.write_table(
        make_arrow_table("portal_articles", [article("b")]),
        next(tmp_path.glob("*.parquet/delivery-*")),
    )
    with pytest.raises(InputError, match="delivery-0.parquet has changed"):
        read_table_as_stream(
            spark, str(tmp_path), "portal_articles", str(tmp_path / "out"), 1
        )


@pytest.fixture
def revisions(monkeypatch):
    """The rows that each call of `revise` hands on to be aggregated anew."""
    returned, revise = [], UpsertTable.revise

    def recorded(*arguments, **options):
        returned.append(revise(*arguments, **options))
        return returned[-1]

    monkeypatch.setattr(UpsertTable, "revise", recorded)
    return returned


def test_a_batch_of_articles_does_not_read_the_earlier_ones(spark, revisions, tmp_path):
    for batch in range(10):
        rows = [
            article(
                f"{batch}-{n}", publish_date=f"2024-{n % 12 + 1}-1", source=f"报{n % 5}"
            )
            for n in range(300)
        ]
        write_input_batch(tmp_path, "portal_articles", rows)
    months = streaming.stream_article_monthly(
        spark, str(tmp_path), str(tmp_path / "out"), batches=10
    )
    assert_rows(
        months, [(f"2024-{month:02d}", "news", 250, 5) for month in range(1, 13)]
    )
    rows_read = [
        spark.read.parquet(*revised.inputFiles()).count() for revised in revisions
    ]
    assert len(rows_read) == 10 and max(rows_read) <= 3 * 12 * 5


def test_articles_are_scanned_once_and_python_is_not_called_per_id(
    spark, capsys, tmp_path
):
    write_input_batch(tmp_path, "portal_articles", [article("a"), article("b")])
    arriving = read_table_as_stream(
        spark, str(tmp_path), "portal_articles", str(tmp_path / "out"), 1
    )
    query = (
        articles.build_articles_writer(arriving, str(tmp_path / "out"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.explain()
    explained = capsys.readouterr().out
    assert "StreamingDeduplicate" in explained and "FlatMapGroups" not in explained
    assert query.lastProgress.numInputRows == 2


def test_only_repeats_read_the_counted_articles_and_only_higher_lines(
    spark, monkeypatch, capsys, tmp_path
):
    materialize = articles.materialize

    def explained(rows, label):
        rows.explain("formatted")
        return materialize(rows, label)

    monkeypatch.setattr(articles, "materialize", explained)
    for lines, scanned_above in [
        ({"a": 5}, []),
        ({"b": 1}, []),
        ({"a": 6, "c": 2}, ["6"]),
    ]:
        write_input_batch(
            tmp_path,
            "portal_articles",
            [article(name, line_no=line) for name, line in lines.items()],
        )
        streaming.stream_article_monthly(spark, str(tmp_path), str(tmp_path / "out"))
        assert (
            re.findall(
                r"PushedFilters: .*GreaterThan\(line_no,(\d+)\)",
                capsys.readouterr().out,
            )
            == scanned_above
        )


@pytest.mark.parametrize("table", ["article_months", "counted_articles"])
def test_a_displacement_is_counted_once_after_a_stop(
    spark, monkeypatch, tmp_path, table
):
    write_small_file = storage.write_small_file

    def commit_and_stop(session, path, text):
        write_small_file(session, path, text)
        if path.endswith(f"{table}/_commits/00000002-added"):
            raise RuntimeError("stopped on purpose")

    def run(line: int):
        write_input_batch(
            tmp_path,
            "portal_articles",
            [article("a", line_no=line, publish_date=f"2024-{line}-1")],
        )
        return streaming.stream_article_monthly(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    monkeypatch.setattr(storage, "write_small_file", commit_and_stop)
    run(3)
    with pytest.raises(StreamingQueryException):
        run(2)
    assert_rows(run(1), [("2024-01", "news", 1, 1)])


def test_odd_and_repeated_articles_count_once_or_not_at_all(spark, tmp_path):
    january = ("2024-01", "news", 2, 1)
    march = {"publish_date": "2023-03-01"}
    invalid = [
        {},
        article(None),
        article(""),
        article("a", source=None),
        article("a", publish_date="2024-02-30"),
    ]
    deliveries = [
        (invalid, []),
        (
            [
                *[article("a", line_no=50)] * 3,
                article("a", line_no=None, **march),
                article("b", line_no=None),
            ],
            [january],
        ),
        ([], [january]),
        (
            [
                *invalid,
                article("a", line_no=50, **march),
                article("a", line_no=60, **march),
            ],
            [january],
        ),
        (
            [
                article("a", line_no=30, **march),
                *[article("a", line_no=20, source="乙报")] * 2,
            ],
            [("2024-01", "news", 2, 2)],
        ),
        (
            [article("a", line_no=10, **march)],
            [("2023-03", "news", 1, 1), ("2024-01", "news", 1, 1)],
        ),
    ]
    for rows, expected in deliveries:
        write_input_batch(tmp_path, "portal_articles", rows)
        assert_rows(
            streaming.stream_article_monthly(
                spark, str(tmp_path), str(tmp_path / "out")
            ),
            expected,
        )


def test_a_batch_of_weather_scans_only_the_buckets_of_its_regions(
    spark, revisions, capsys, tmp_path
):
    write_input_batch(
        tmp_path, "weather_responses", [weather_response({"2025-07-01T00:00": 1.0})]
    )
    streaming.stream_weather_monthly(spark, str(tmp_path), str(tmp_path / "out"))
    for revised in revisions:
        revised.explain("formatted")
    pushed = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert len(pushed) == 4 and all("EqualTo(bucket," in filters for filters in pushed)
