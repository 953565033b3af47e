"""Read change requests from the feeds, track them in a ledger, and record rejections."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.model.operational import CHANGE_FEED
from freightmart.operators.selection import deduplicate_feed
from freightmart.sources.parquet import write_parts
from freightmart.sources.scratch import new_scratch_path, write_scratch
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables

CHANGE_LEDGER_TABLE = "taken_changes"
REJECTED_CHANGES_TABLE = "refused_changes"
_LEDGER_KEY = ["change_id", "feed", "change_kind"]
_REJECTED_SCHEMA = "change_id bigint, table_name string, refusal string, feed string"


class ChangeResults(NamedTuple):
    """A batch's accepted and rejected changes. The `refusal` column holds the rejection reason."""

    accepted: DataFrame
    refused: DataFrame


def requested(
    tables: Tables, kind: str, *columns: str, feed: str = CHANGE_FEED.name
) -> DataFrame:
    """Return deduplicated changes of one kind, with the ledger key, `changed_at` and `columns`."""
    changes = (
        tables[feed]
        .filter(F.col("change_kind") == kind)
        .withColumn("feed", F.lit(feed))
    )
    return deduplicate_feed(changes, *_LEDGER_KEY, "changed_at", *columns)


def register_new_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Register and return the `requested` changes not yet in the ledger, including late arrivals.

    The ledger entries are published together with the caller's writes, so a rerun never applies
    a change twice and a failed run loses none.
    """
    if CHANGE_LEDGER_TABLE in store:
        changes = changes.join(store[CHANGE_LEDGER_TABLE], _LEDGER_KEY, "left_anti")
    new_changes = write_scratch(changes)
    if new_changes.rows:
        store.append(CHANGE_LEDGER_TABLE, new_changes.read().select(*_LEDGER_KEY))
    return new_changes.read()


def record_change_results(
    store: TableStore, table_name: str, validated: DataFrame
) -> ChangeResults:
    """Split changes on `refusal`, and append the rejected ones to `refused_changes`."""
    parts = write_parts(
        validated,
        new_scratch_path(store.spark, "verdicts"),
        F.expr("IF(refusal IS NULL, 'accepted', 'refused')"),
        ("accepted", "refused"),
    )
    store.create(REJECTED_CHANGES_TABLE, _REJECTED_SCHEMA)
    if parts["refused"].rows:
        record_rejections(
            store, parts["refused"].read().withColumn("table_name", F.lit(table_name))
        )
    return ChangeResults(parts["accepted"].read(), parts["refused"].read())


def record_rejections(store: TableStore, rejected: DataFrame) -> None:
    """Append rejections not already in `refused_changes`. The `feed` column is optional."""
    store.create(REJECTED_CHANGES_TABLE, _REJECTED_SCHEMA)
    feed = "feed" if "feed" in rejected.columns else "string(NULL) AS feed"
    entries = rejected.selectExpr("change_id", "table_name", "refusal", feed)
    if store.paths(REJECTED_CHANGES_TABLE):
        entries = entries.subtract(store[REJECTED_CHANGES_TABLE])
    store.append(REJECTED_CHANGES_TABLE, entries)
