"""Parse and validate CSV files (sheets) that were uploaded line by line, each with its own header.

The input has one row per line: ``file_id``, ``line_no`` (1 is the header) and ``line``. Headers are joined to the
data lines, so large files are distributed across the cluster and a malformed file does not affect the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabwright.functions.columns import quote_identifiers, quote_identifier, text_sql
from tabwright.functions.text import split_csv_fields, unquote_field_sql
from tabwright.operators.lookup import LookupTable, lookup
from tabwright.operators.ordering import running_totals
from tabwright.sources.scratch import materialize, scratch_table

LINE_KEYS = ["file_id", "line_no"]
OK = "ok"
NO_HEADER = "no_header"
MISSING_COLUMNS = "missing_columns"

# Valid formats for non-empty fields of each numeric type. Nine digits always fit in an int.
_TYPE_PATTERNS = {
    "int": r"\A-?[0-9]{1,9}\z",
    "double": r"\A(?:-?[0-9]{1,9}(?:\.[0-9]+)?|NaN)\z",
}
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


class SheetColumn(NamedTuple):
    """A mapping from a CSV ``header`` to the output column ``name`` of type ``int``, ``double`` or ``string``."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class SheetLayout:
    """The columns to load and the required headers. Files missing a required header are rejected."""

    columns: tuple[SheetColumn, ...]
    required: tuple[str, ...]


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as numbered lines with ``file_name`` and its hash, ``file_id``.

    Large files are read in blocks. Each line number is the position within its block plus the line count of the
    file's preceding blocks, which avoids sorting the file.
    """
    lines_df = scratch_table(
        spark.read.text(input_dir).selectExpr(
            "_metadata.file_name",
            "xxhash64(_metadata.file_name) as file_id",
            "_metadata.file_block_start as block",
            "monotonically_increasing_id() as serial",
            "value as line",
        )
    )
    block_sizes_df = lines_df.groupBy("file_id", "block").agg(
        expr("count(1) as lines"), expr("min(serial) as first_serial")
    )
    blocks = materialize(block_sizes_df)
    offsets_df = running_totals(
        blocks.frame, blocks.rows, ["file_id"], ["block"], {"lines": "lines"}
    ).selectExpr("file_id", "block", "lines_before + 1 - first_serial as shift")
    joined_df = lookup(lines_df, offsets_df, ["file_id", "block"], ["serial"])
    return joined_df.selectExpr(
        "file_name", "file_id", "int(serial + shift) as line_no", "line"
    )


def with_positions(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique bigint position across all files, ordered by ``file_id`` and then ``line_no``."""
    line_counts = materialize(
        df.groupBy("file_id").agg(F.max("line_no").alias("lines"))
    )
    offsets_df = running_totals(
        line_counts.frame, line_counts.rows, [], ["file_id"], {"lines": "lines"}
    )
    joined_df = lookup(
        df, offsets_df.select("file_id", "lines_before"), ["file_id"], ["line_no"]
    )
    return joined_df.withColumn(output_col, expr("lines_before + line_no")).drop(
        "lines_before"
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines caused by retried uploads. Duplicates are identical, so no sort is needed."""
    return lines_df.select(*LINE_KEYS, "line").distinct()


def read_headers(lines_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return ``status``, ``missing`` headers, ``n_columns`` and column ``positions`` for each file with a line 1."""
    position_exprs = [
        f"int(array_position(names, {text_sql(column.header)}))"
        for column in layout.columns
    ]
    missing_exprs = [
        f"if(array_contains(names, {text_sql(header)}), null, {text_sql(header)})"
        for header in layout.required
    ]
    missing_sql = f"if(names is null, null, nullif(concat_ws(',', {', '.join(missing_exprs) or 'null'}), ''))"
    return _header_names(lines_df).selectExpr(
        "file_id",
        f"if(names is null, '{NO_HEADER}', if({missing_sql} is null, '{OK}', '{MISSING_COLUMNS}')) as status",
        f"{missing_sql} as missing",
        "array_size(names) as n_columns",
        f"array({', '.join(position_exprs)}) as positions",
    )


def check_lines(
    lines_df: DataFrame, header_lookup: LookupTable, layout: SheetLayout
) -> DataFrame:
    """Parse and validate deduplicated data lines against their file's header.

    Returns the lines with ``has_header``, a rejection ``reason`` (null for valid lines) and the typed columns.
    Empty fields become null and whitespace is not trimmed.
    """
    fields_df = header_lookup.attach(lines_df, ["line_no"]).withColumn(
        "fields", split_csv_fields(col("line"))
    )
    # Position 0 marks a column missing from the file, and get() returns null for the resulting negative index.
    # Use one transform for all columns: per-column expressions make the generated method too large for the JVM to compile.
    selected_fields_sql = "transform(positions, position -> get(fields, position - 1))"
    selected_df = fields_df.selectExpr(
        *LINE_KEYS,
        "line",
        "status",
        "array_size(fields) = n_columns as fits_header",
        f"transform({selected_fields_sql}, field -> {unquote_field_sql('field')}) as texts",
    )
    raw_values_df = selected_df.selectExpr(
        *LINE_KEYS,
        "line",
        "status",
        "fits_header",
        *[
            f"nullif(texts[{index}], '') as {quote_identifier(column.name)}"
            for index, column in enumerate(layout.columns)
        ],
    )
    invalid_number_cases = [
        f"when not {quote_identifier(column.name)} rlike {text_sql(_TYPE_PATTERNS[column.type])} then {text_sql('bad_number:' + column.name)}"
        for column in layout.columns
        if column.type in _TYPE_PATTERNS
    ]
    reason_sql = f"""
        case when status is null then '{NO_HEADER}'
             when status != '{OK}' then status
             when line is null or line = '' then 'empty'
             when fits_header is null then 'bad_quoting'
             when not fits_header then 'field_count'
             {' '.join(invalid_number_cases)}
        end
    """
    cast_templates = {
        "string": "{0}",
        "int": "try_cast({0} as int)",
        "double": "nanvl(try_cast({0} as double), null)",
    }
    return raw_values_df.selectExpr(
        *LINE_KEYS,
        "line",
        "status is not null as has_header",
        f"{reason_sql} as reason",
        *[
            f"{cast_templates[column.type].format(quote_identifier(column.name))} as {quote_identifier(column.name)}"
            for column in layout.columns
        ],
    )


def select_valid_rows(checked_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the valid lines as typed rows. Checkpoint ``checked_df`` first, or the filter repeats the parsing."""
    return checked_df.filter("reason is null").select(
        *LINE_KEYS, *quote_identifiers(column.name for column in layout.columns)
    )


def quarantine(
    checked_df: DataFrame, header_lines_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Return invalid data lines and the header lines of rejected files, each with its rejection ``reason``."""
    rejected_files_df = headers_df.filter(f"status != '{OK}'").selectExpr(
        "file_id", "concat_ws(':', status, missing) as reason"
    )
    columns = [*LINE_KEYS, "line", "reason"]
    rejected_headers_df = header_lines_df.join(rejected_files_df, "file_id").select(
        columns
    )
    return (
        checked_df.filter("reason is not null")
        .select(columns)
        .unionByName(rejected_headers_df)
    )


def validate_sheets(lines_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return one row per file with its header status and counts of valid and invalid data lines."""
    header_lookup = LookupTable.build(read_headers(lines_df, layout), ["file_id"])
    counts_df = (
        check_lines(
            deduplicate_lines(lines_df.filter("line_no > 1")), header_lookup, layout
        )
        .groupBy("file_id")
        .agg(expr("count(1) as n_lines"), expr("count(1) - count(reason) as n_good"))
    )
    return counts_df.join(header_lookup.frame, "file_id", "full").selectExpr(
        "file_id",
        f"coalesce(status, '{NO_HEADER}') as status",
        "missing",
        "n_columns",
        "coalesce(n_lines, 0) as n_lines",
        "coalesce(n_good, 0) as n_good",
        "coalesce(n_lines - n_good, 0) as n_bad",
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all well-formed lines whose field count matches the header.

    Columns with any non-numeric value are ``string``, integers with no nulls are ``bigint``, and the rest are ``double``.
    """
    headers_df = _header_names(lines_df).filter("names is not null")
    column_counts_df = headers_df.selectExpr(
        "file_id", "array_size(names) as n_columns"
    )
    values_df = (
        lookup(
            deduplicate_lines(lines_df.filter("line_no > 1")),
            column_counts_df,
            ["file_id"],
            ["line_no"],
        )
        .select("file_id", "n_columns", split_csv_fields(col("line")).alias("fields"))
        .selectExpr(
            "file_id",
            "posexplode(if(array_size(fields) = n_columns, fields, null)) as (slot, field)",
        )
        .selectExpr("file_id", "slot", f"{unquote_field_sql('field')} as text")
        .selectExpr("file_id", "slot", "if(text in ('', 'NaN'), null, text) as value")
    )
    column_stats_df = values_df.groupBy("file_id", "slot").agg(
        expr("count(value) as n_values"),
        expr("count(1) - count(value) as n_missing"),
        expr(f"bool_or(not value rlike {text_sql(_NUMBER_PATTERN)}) as has_text"),
        expr("bool_or(contains(value, '.')) as has_point"),
    )
    columns_df = headers_df.selectExpr(
        "file_id", "posexplode(names) as (slot, column_name)"
    )
    return columns_df.join(column_stats_df, ["file_id", "slot"], "left").selectExpr(
        "file_id",
        "slot + 1 as position",
        "column_name",
        "if(has_text, 'string', if(not has_point and n_missing = 0, 'bigint', 'double')) as inferred_type",
        "coalesce(n_values, 0) as n_values",
        "coalesce(n_missing, 0) as n_missing",
    )


def _header_names(lines_df: DataFrame) -> DataFrame:
    fields_df = deduplicate_lines(lines_df.filter("line_no = 1")).select(
        "file_id", split_csv_fields(col("line")).alias("fields")
    )
    return fields_df.selectExpr(
        "file_id", f"transform(fields, field -> {unquote_field_sql('field')}) as names"
    )
