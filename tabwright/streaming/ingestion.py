"""Streaming ingestion of CSV files that are uploaded line by line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.lookup import LookupTable, lookup
from tabwright.plans import passengers as px
from tabwright.session import run_concurrently
from tabwright.sources import sheets
from tabwright.sources.runs import Run
from tabwright.sources.scratch import materialize
from tabwright.sources.sheets import SheetLayout
from tabwright.sources.tables import stream_table
from tabwright.streaming.sinks import (
    AppendTable,
    CompactedTable,
    with_batch_scope,
    run_stream,
)

_LINE_FIELDS = "file_id bigint, line_no int, line string"
_BATCHES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class SheetLoader:
    """Loads micro-batches of deduplicated lines.

    Lines that arrive before their header are buffered in the ``waiting`` table, loaded when the header arrives, and
    removed from the buffer at its next snapshot. A stream-stream join would instead retain every line in state
    indefinitely and process each large file in a single task.
    """

    layout: SheetLayout
    headers: CompactedTable
    rows: AppendTable
    quarantine: AppendTable
    waiting: CompactedTable

    @classmethod
    def at(cls, run: Run, layout: SheetLayout) -> SheetLoader:
        columns_ddl = ", ".join(
            f"`{column.name}` {column.type}" for column in layout.columns
        )
        line_schema = StructType.fromDDL(_LINE_FIELDS)
        unloaded_schema = StructType.fromDDL(f"{_LINE_FIELDS}, reason string")
        row_schema = StructType.fromDDL(f"file_id bigint, line_no int, {columns_ddl}")
        return cls(
            layout,
            headers=CompactedTable.at(
                run, "headers", line_schema, _BATCHES_PER_SNAPSHOT
            ),
            rows=AppendTable.at(run, "rows", row_schema),
            quarantine=AppendTable.at(run, "quarantine", unloaded_schema),
            waiting=CompactedTable.at(
                run, "waiting", unloaded_schema, _BATCHES_PER_SNAPSHOT
            ),
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch from ``foreachBatch``. Only state from earlier batches is read, so replays are idempotent."""
        incoming_df = materialize(batch_df).frame
        new_headers_df = incoming_df.filter("line_no = 1")
        lines_df = incoming_df.filter("line_no > 1")
        known_headers_df = new_headers_df
        if batch_id:
            # Each header arrives only once, so its buffered lines are processed in exactly one batch.
            ready_df = _with_header_flag(
                self.waiting.read(before=batch_id), new_headers_df
            ).filter("has_header")
            lines_df = lines_df.unionByName(ready_df.select(lines_df.columns))
            file_ids_df = incoming_df.select("file_id").distinct()
            known_headers_df = known_headers_df.unionByName(
                self.headers.read(before=batch_id).join(file_ids_df, "file_id", "semi")
            )
        header_lookup = LookupTable.build(
            sheets.read_headers(known_headers_df, self.layout), ["file_id"]
        )
        checked_df = materialize(
            sheets.check_lines(lines_df, header_lookup, self.layout)
        ).frame
        rejected_df = sheets.quarantine(
            checked_df.filter("has_header"), new_headers_df, header_lookup.frame
        )

        def filter_pending_lines(buffered_df: DataFrame) -> DataFrame:
            return _filter_headerless_lines(
                buffered_df,
                self.headers.read(before=batch_id).unionByName(new_headers_df),
            )

        run_concurrently(
            batch_df.sparkSession,
            lambda: self.headers.add(batch_id, new_headers_df),
            lambda: self.rows.append(
                batch_id, lambda: sheets.select_valid_rows(checked_df, self.layout)
            ),
            lambda: self.quarantine.append(batch_id, lambda: rejected_df),
            lambda: self.waiting.add(
                batch_id, checked_df.filter("not has_header"), filter_pending_lines
            ),
        )

    def set_aside(self) -> DataFrame:
        """Return quarantined lines and lines still awaiting a header, each with the reason it was not loaded."""
        return self.quarantine.read().unionByName(
            _filter_headerless_lines(self.waiting.read(), self.headers.read())
        )


def stream_load_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid lines from uploaded CSV files to the typed ``rows`` table, regardless of arrival order.

    Invalid lines and rejected files are written to ``quarantine`` with a reason. Lines that arrive before their header
    are buffered in ``waiting``. :meth:`SheetLoader.set_aside` returns all lines that have not been loaded so far.
    """
    run = Run(spark, "stream_load_manifests", output_dir, data_dir=data_dir)
    loader = SheetLoader.at(run, px.MANIFEST_LAYOUT)
    lines_df = stream_table(spark, data_dir, px.MANIFEST_LINES, files_per_batch).select(
        *sheets.LINE_KEYS, "line"
    )
    run_stream(
        run,
        lines_df.dropDuplicates(sheets.LINE_KEYS).writeStream.foreachBatch(
            with_batch_scope(loader.load)
        ),
    )
    return loader.rows.read()


def _with_header_flag(lines: DataFrame, header_lines_df: DataFrame) -> DataFrame:
    """Add ``has_header``: true if the line's file has a header in ``header_lines_df``, otherwise null."""
    return lookup(
        lines,
        header_lines_df.selectExpr("file_id", "true as has_header"),
        ["file_id"],
        ["line_no"],
    )


def _filter_headerless_lines(lines: DataFrame, header_lines_df: DataFrame) -> DataFrame:
    return (
        _with_header_flag(lines, header_lines_df)
        .filter("has_header is null")
        .drop("has_header")
    )
