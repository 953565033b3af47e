"""Split CSV files into raw records in parallel, even within a single large file.

Quoted fields may contain line breaks, which Spark's CSV reader only supports by reading each file
in a single task. This module reads files as splittable text instead, then reassembles the few
multiline records.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.functions.csv_fields import (
    RECORD_END_PATTERN,
    RECORD_CONTINUATION_PATTERN,
    RECORD_START_PATTERN,
)
from freightmart.operators.joins import union_all
from freightmart.operators.keys import compute_block_offsets
from freightmart.operators.ordered import OrderedGroups
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.literals import create_literal_df
from freightmart.sources.scratch import materialize

_COLUMNS = ("line_id", "folder", "table_name", "file_id", "line_no", "line_text")
_SCHEMA = (
    "line_id bigint, folder string, table_name string, file_id string, line_no bigint, "
    "line_text string"
)
_LINE_KEY = ["file_id", "line_no"]
_RECORD_KEY = ["file_id", "first_line"]

# Alternative file names accepted for a table.
_TABLE_ALIASES = {"client_accounts": ("clients",)}


def read_records(spark: SparkSession, folder: str, tables: Iterable[str]) -> DataFrame:
    """Read the raw records of the given tables from `folder`, using the `csv_lines` schema.

    Each table is a file or subfolder named `<table>.csv` or `<table>`; missing tables yield no
    rows. `file_id` is the file's path, and `line_no` is the line on which the record starts.
    """
    paths = _find_table_paths(spark, folder, tables)
    if not paths:
        return create_literal_df(spark, [], _SCHEMA)
    return _assemble_records(
        _read_numbered_lines(spark, paths).withColumn("folder", F.lit(folder))
    )


def read_records_from_chunks(chunks: DataFrame) -> DataFrame:
    """Like `read_records`, but read the file chunks of all folders in the `csv_files` table.

    A running count of line feeds gives each chunk's starting line number, so chunks are split
    independently and only the segments of a single line are ever grouped together.
    """
    chunks = chunks.selectExpr(
        "*",
        "to_json(array(folder, table_name)) AS file_id",
        r"split(piece_text, '\n') AS parts",
    )
    newline_counts = materialize(
        chunks.selectExpr("file_id", "piece_id", "size(parts) - 1 AS feeds")
    )
    ordered_counts = OrderedGroups.of(newline_counts, ["file_id"], ["piece_id"])
    offsets = ordered_counts.with_sum_before("lines_before", F.col("feeds")).rows
    segments = (
        chunks.join(offsets.drop("file_id"), "piece_id")
        .select("*", F.posexplode("parts").alias("place", "part"))
        .filter("place < feeds OR part != ''")
        .withColumn("line_no", F.expr("lines_before + place + 1"))
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece_id", "part")))["part"], ""
    )
    lines = segments.groupBy("folder", "table_name", *_LINE_KEY).agg(
        text.alias("line_text")
    )
    without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace("line_text", r"\A\uFEFF", "")
    )
    numbered = lines.withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "line_text": F.coalesce(without_bom, "line_text"),
        }
    )
    return materialize(
        _assemble_records(materialize(numbered)).hint("rebalance", "table_name")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    fragments = _find_multiline_fragments(lines)
    single_line_records = lines.join(fragments, _LINE_KEY, "left_anti")
    records = single_line_records.unionByName(
        materialize(_merge_multiline_records(fragments))
    )
    # Lines were split on LF, so CRLF-terminated records still have a trailing CR.
    text = F.col("line_text")
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    # A header with an unclosed quote is reported like any other malformed line, not skipped.
    is_malformed_header = (F.col("line_no") == 1) & _has_odd_quotes()
    line_no = F.when(is_malformed_header, 0).otherwise(F.col("line_no"))
    return records.withColumns({"line_no": line_no, "line_text": trimmed}).select(
        *_COLUMNS
    )


def _has_odd_quotes() -> Column:
    quote_count = F.octet_length("line_text") - F.expr(
        """octet_length(replace(line_text, '"', ''))"""
    )
    return quote_count % 2 == 1


def _find_table_paths(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, list[str]]:
    entry_names = FileSystem(spark, folder).names(folder)
    paths = {
        table: [
            f"{folder}/{name}"
            for name in entry_names
            if name.removesuffix(".csv") in (table, *_TABLE_ALIASES.get(table, ()))
        ]
        for table in tables
    }
    return {table: table_paths for table, table_paths in paths.items() if table_paths}


def _read_numbered_lines(spark: SparkSession, paths: dict[str, list[str]]) -> DataFrame:
    """Read physical lines and number them per file. Relies on tasks reading each split in order."""
    lines = union_all(
        spark.read.text(table_paths, lineSep="\n").selectExpr(
            f"'{table}' AS table_name",
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS split",
            "value AS line_text",
        )
        for table, table_paths in paths.items()
    )
    lines_with_ids = materialize(
        lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    offsets = materialize(
        compute_block_offsets(lines_with_ids, ["file_id"], "split", "line_id")
    )
    numbered = lines_with_ids.join(offsets, ["file_id", "split"])
    return numbered.withColumn("line_no", F.expr("line_id + _offset")).drop(
        "split", "_offset"
    )


def _find_multiline_fragments(lines: DataFrame) -> DataFrame:
    """Return the lines of multiline records, each with its record's `first_line`.

    Two stray quotes can look like the start and end of one record. Such a span is discarded if
    any inner line is not a valid record continuation.
    """
    candidates = materialize(
        lines.join(materialize(_find_multiline_spans(lines)), _LINE_KEY)
    )
    invalid = candidates.filter(
        F.col("is_inner") & ~F.col("line_text").rlike(RECORD_CONTINUATION_PATTERN)
    )
    return candidates.join(
        invalid.select(*_RECORD_KEY).distinct(), _RECORD_KEY, "left_anti"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the line numbers covered by each candidate multiline record.

    A multiline record starts and ends on lines with an odd number of quotes. Two successive such
    lines form a span if the first can open a record and the second can close it. An unclosed
    quote therefore invalidates only its own line, not the rest of the file.
    """
    boundaries = lines.filter(_has_odd_quotes()).select(
        "file_id",
        "line_no",
        F.col("line_text").rlike(RECORD_START_PATTERN).alias("opens"),
        F.col("line_text").rlike(RECORD_END_PATTERN).alias("closes"),
    )
    # Some lines can both open and close a record. In a run of candidate pairs, keep every other one.
    is_run_start = F.expr("(closes AND previous.opens) IS NOT TRUE")
    paired = (
        OrderedGroups.of(materialize(boundaries), ["file_id"], ["line_no"])
        .with_previous("previous", F.struct("line_no", "opens"))
        .with_count_before("edge_no")
        .with_previous("run_start", F.when(is_run_start, F.col("edge_no")))
        .rows.filter(~is_run_start & F.expr("(edge_no - run_start) % 2 = 1"))
    )
    span_lines = paired.selectExpr(
        "file_id",
        "previous.line_no AS first_line",
        "line_no AS last_line",
        "explode(sequence(previous.line_no, line_no)) AS line_no",
    )
    return span_lines.withColumn(
        "is_inner", F.expr("line_no NOT IN (first_line, last_line)")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into a single row."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    records = lines.groupBy("folder", "table_name", *_RECORD_KEY).agg(
        F.min("line_id").alias("line_id"),
        F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
    )
    return records.withColumnRenamed("first_line", "line_no")
