"""Read corpus tables and join per-document results back to the documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.operators.joins import join_skewed
from freightmart.sources.parquet import read_paths
from freightmart.sources.scratch import write_scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
MAX_BROADCAST_BYTES = 32 * 2**20
# Estimated size of a row with a single numeric key in a broadcast hash table.
ROW_BYTES = 48


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` under `source`."""
    return read_paths(spark, [f"{source}/{name}.parquet"], SCHEMAS[name])


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough; otherwise the join shuffles both sides."""
    return F.broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow, numeric DataFrame to get its row count, and broadcast it if small."""
    materialized = write_scratch(df)
    return broadcast_if_small(materialized.read(), materialized.rows * ROW_BYTES)


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_on_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is null or not in `ids`."""
    return _join_on_ids(documents, ids, "left_anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each `doc_id`, and all rows with a null ID.

    IDs are normally unique. The duplicate check does not read the text column, and the input is
    returned unchanged if it finds no duplicates.
    """
    id_counts = documents.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = write_scratch(id_counts.filter("count > 1").select("doc_id"))
    if not duplicate_ids.rows:
        return documents
    row = F.struct("*")
    min_row = F.min_by(row, F.struct("text", F.to_json(row))).alias("row")
    deduped_df = (
        filter_by_ids(documents, duplicate_ids.read())
        .groupBy("doc_id")
        .agg(min_row)
        .select("row.*")
    )
    return exclude_ids(documents, duplicate_ids.read()).unionByName(deduped_df)


def _join_on_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = materialize_for_join(ids.select("doc_id"))
    wrapped_df = documents.select("doc_id", F.struct("*").alias("row"))
    return join_skewed(wrapped_df, join_keys, "doc_id", how).select("row.*")
