"""Read raw CSV files in parallel, regardless of file size or column order.

Spark can split a CSV file only if it has no multiline records. A parallel first pass finds each file's header and
checks whether any line ends inside quotes. If none does and the headers match, Spark reads the files in place.
Otherwise, the same pass determines whether each split starts inside quotes. Tasks then assemble their lines into
records, and only records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_csv,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellstrata.operators.numbering import number_in_file_order
from wellstrata.operators.reshape import union_by_name
from wellstrata.sources.csv_files import CsvFiles, build_string_schema
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import materialize

# Match a line whose last field has an unclosed quote. A quote that does not start a field is a literal character.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
# Spark's reader skips lines that contain only these characters.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
# Sentinel ID for a fragment that continues a record from an earlier split.
_CONTINUATION = -1
_FRAGMENTS_PER_BATCH = 2_000

_SPLIT_KEY_FIELDS = {"file": pa.string(), "start": pa.int64()}
_SPLIT_SCHEMA = pa.schema(
    {
        **_SPLIT_KEY_FIELDS,
        "header": pa.string(),
        "is_plain": pa.bool_(),
        "ends_open": pa.list_(pa.bool_()),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        **_SPLIT_KEY_FIELDS,
        "layout": pa.int64(),
        "id": pa.int64(),
        "text": pa.string(),
        "whole": pa.bool_(),
    }
)


class Split(NamedTuple):
    """First-pass metadata for one split. `ends_open` is indexed by whether the split starts inside quotes."""

    file: str
    start: int
    header: str | None
    is_plain: bool
    ends_open: list[bool]


@dataclass(frozen=True)
class RawCsvSource:
    """An inspected CSV file or folder of CSV files, with all columns read as strings."""

    spark: SparkSession
    path: str
    splits: list[Split]

    @classmethod
    def inspect(cls, spark: SparkSession, path: str) -> RawCsvSource:
        split_rows = (
            _read_lines_with_quote_state(spark, path)
            .mapInArrow(_describe_splits, from_arrow_schema(_SPLIT_SCHEMA))
            .collect()
        )
        return cls(spark, path, sorted(Split(*row) for row in split_rows))

    @property
    def headers(self) -> dict[str, tuple[str, ...]]:
        """Column names keyed by file path."""
        return {
            split.file: _normalize_column_names(split.header)
            for split in self.splits
            if split.header
        }

    def in_place(self) -> CsvFiles | None:
        """Return a `CsvFiles` for Spark's native reader, or None if the files must be loaded with `read`.

        Files that do not start with a single-line header also use the native reader, with one task per file.
        """
        if any(split.start == 0 and not split.header for split in self.splits):
            return CsvFiles.as_text(self.spark, self.path)
        layouts = set(self.headers.values()) or {()}
        if len(layouts) == 1 and all(split.is_plain for split in self.splits):
            return CsvFiles(
                self.path, build_string_schema(layouts.pop()), quoted_line_breaks=False
            )
        return None

    def read(self) -> DataFrame:
        """Read all records, matching columns by name and filling missing columns with null.

        The result is either a direct file scan or includes a `line_no` column.
        """
        if files := self.in_place():
            return files.read(self.spark)
        layouts = list(dict.fromkeys(self.headers.values()))
        records_df = self._records(
            {file: layouts.index(header) for file, header in self.headers.items()}
        )
        if all(LINE_NO in header for header in layouts):
            passthrough_cols = []
        else:
            position = struct(
                col("file").alias("file_path"),
                col("start").alias("file_block_start"),
                "id",
            )
            records_df, passthrough_cols = number_in_file_order(
                records_df, LINE_NO, position
            ), [LINE_NO]

        def parse_layout(layout_id: int, header: tuple[str, ...]) -> DataFrame:
            fields = from_csv(
                "text", build_string_schema(header).toDDL(), {"escape": '"'}
            )
            parsed_df = records_df.where(col("layout") == layout_id).select(
                *passthrough_cols, explode(array(fields)).alias("cells")
            )
            return parsed_df.select(
                *passthrough_cols,
                *(
                    col("cells")[name].alias(name)
                    for name in header
                    if name not in passthrough_cols
                ),
            )

        return union_by_name([parse_layout(*layout) for layout in enumerate(layouts)])

    def _records(self, layout_by_file: dict[str, int]) -> DataFrame:
        """Return each record's `text`, its file's `layout` and its `id` within the split where it starts."""
        continuation_splits, in_quotes = set(), False
        for prev_split, split in pairwise(self.splits):
            in_quotes = (
                prev_split.file == split.file and prev_split.ends_open[in_quotes]
            )
            if in_quotes:
                continuation_splits.add((split.file, split.start))

        def build_fragments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (file, start), split_batches in _group_by_split(batches):
                fragments = _pieces(
                    split_batches,
                    (file, start) in continuation_splits,
                    has_header=start == 0,
                )
                while chunk := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
                    constants = (
                        pa.repeat(value, len(chunk))
                        for value in (file, start, layout_by_file[file])
                    )
                    yield pa.record_batch(
                        [*constants, *map(pa.array, zip(*chunk))], _FRAGMENT_SCHEMA
                    )

        lines_df = _read_lines_with_quote_state(self.spark, self.path)
        fragments_df = materialize(
            lines_df.mapInArrow(build_fragments, from_arrow_schema(_FRAGMENT_SCHEMA)),
            "csv-records",
        )
        # A split has at most two partial fragments. Each belongs to the most recently started record.
        file_window = Window.partitionBy("file").orderBy("start", "id")
        record_number = count_if(col("id") != _CONTINUATION).over(file_window)
        partial_df = fragments_df.where(~col("whole")).withColumn(
            "record", record_number
        )
        sorted_fragments = array_sort(
            collect_list(struct("start", "id", "text"))
        ).alias("parts")
        reassembled_df = (
            partial_df.groupBy("file", "layout", "record")
            .agg(sorted_fragments)
            .select(
                "file",
                "layout",
                *(col("parts")[0][name].alias(name) for name in ("start", "id")),
                array_join("parts.text", "\n").alias("text"),
            )
        )
        return fragments_df.where("whole").drop("whole").unionByName(reassembled_df)


def _normalize_column_names(header: str) -> tuple[str, ...]:
    """Parse a header line, appending the column index to empty and duplicate names as Spark does."""
    names = next(csv.reader([header]))
    return tuple(
        name if name and names.count(name) == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, flagging whether each ends inside quotes if it starts outside (`opens`) or inside (`stays_open`)."""
    line = make_valid_utf8("value")
    quote = lit('"')
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        line.alias("line"),
        (line.contains(quote) & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
        (~line.contains(quote) | concat(quote, line).rlike(_ENDS_IN_QUOTES)).alias(
            "stays_open"
        ),
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group batches by input split. A task may read several splits, and a batch may span more than one."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                )
            )
            bounds = [
                0,
                *pc.add(pc.indices_nonzero(is_boundary), 1).to_pylist(),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(bounds))

    return groupby(
        slice_batches(),
        lambda batch: (batch["file"][0].as_py(), batch["start"][0].as_py()),
    )


def _describe_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), split_batches in _group_by_split(batches):
        header = None
        is_plain = True
        ends_open = [False, True]
        for batch_index, batch in enumerate(split_batches):
            # Spark's splittable reader would end a record at any carriage return, quoted or not.
            is_multiline = pc.or_(
                batch["opens"], pc.match_substring_regex(batch["line"], r"(?s)\r.")
            )
            if start == batch_index == 0 and not is_multiline[0].as_py():
                header = (
                    batch["line"][0]
                    .as_py()
                    .removeprefix("\N{BYTE ORDER MARK}")
                    .removesuffix("\r")
                )
            is_plain = is_plain and not is_multiline.true_count
            quote_states = batch.select(["opens", "stays_open"])
            transitions = quote_states.filter(
                pc.or_(batch["opens"], pc.invert(batch["stays_open"]))
            )
            for transition in zip(*transitions.to_pydict().values()):
                ends_open = [transition[ends_open[False]], transition[ends_open[True]]]
        yield pa.RecordBatch.from_pylist(
            [Split(file, start, header, is_plain, ends_open)._asdict()], _SPLIT_SCHEMA
        )


def _pieces(
    split_batches: Iterable[pa.RecordBatch], starts_in_quotes: bool, has_header: bool
) -> Iterator[tuple[int, str, bool]]:
    """Yield `(id, text, is_complete)` for each record or fragment in a split, skipping blank lines."""
    lines = (
        row
        for batch in split_batches
        for row in zip(
            *batch.select(["line", "opens", "stays_open"]).to_pydict().values()
        )
    )
    buffer = []
    in_quotes = starts_in_quotes
    record_id = _CONTINUATION if starts_in_quotes else 0
    for line, opens, stays_open in islice(lines, has_header, None):
        in_quotes = stays_open if in_quotes else opens
        buffer.append(line)
        if not in_quotes:
            text = "\n".join(buffer).removesuffix("\r")
            buffer = []
            if text.strip(_TRIM_CHARS):
                yield record_id, text, record_id != _CONTINUATION
                record_id += 1
    if buffer:
        yield record_id, "\n".join(buffer), False
