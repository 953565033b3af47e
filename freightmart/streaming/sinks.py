"""Write streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightmart.model.dimensional import DERIVED_TABLES
from freightmart.operators.joins import semi_join_batch, union_all
from freightmart.sources.store import TableStore

BatchWriter = Callable[[TableStore, DataFrame], None]
# Compact a table's smaller parts when a batch grows it beyond this many paths.
MAX_PARTS = 128


def start(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    write_batch: BatchWriter,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish the store's current state, then start a query that publishes after each batch.

    The query processes all available data and stops, or keeps running if given a
    `trigger_interval` such as "1 minute". A restart resumes from the checkpoint in the store. The
    batch id is committed atomically with its rows, so a batch Spark replays is not written twice.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = store.reopen()
        if batch_id <= batch_store.properties.get(last_batch_key, -1):
            # Spark only rebuilds a replayed batch's state if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        previous_counts = {
            table: len(batch_store.paths(table)) for table in batch_store.names()
        }
        write_batch(batch_store, batch_df)
        for table, previous_count in previous_counts.items():
            if len(batch_store.paths(table)) > max(previous_count, MAX_PARTS):
                table_def = DERIVED_TABLES.get(table)
                batch_store.merge_small_parts(table, table_def and table_def.dated_by)
        batch_store.properties[last_batch_key] = batch_id
        batch_store.publish()

    store.publish()
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()


def deduplicate_batch(
    batch_df: DataFrame, store: TableStore, *table_names: str
) -> DataFrame:
    """Deduplicate the batch by id (its first column) and drop ids already stored in `table_names`.

    Ids increase in arrival order, so only stored rows at or above the batch's minimum id are read.
    A very late duplicate widens the lookback for that batch and is still detected.
    """
    id_column = batch_df.columns[0]
    deduplicated_df = batch_df.dropDuplicates([id_column])
    if not any(store.paths(table_name) for table_name in table_names):
        return deduplicated_df
    min_id = batch_df.agg(F.min(id_column)).first()[0]
    if min_id is None:
        return deduplicated_df
    existing_ids = union_all(
        store.from_id(table_name, min_id).select(id_column)
        for table_name in table_names
    )
    return deduplicated_df.join(
        semi_join_batch(batch_df, existing_ids, id_column), id_column, "left_anti"
    )


def append_new_rows(
    batch_df: DataFrame, store: TableStore, table_name: str
) -> DataFrame:
    """Deduplicate the batch against `table_name`, then append and return the new rows."""
    store.create_like(table_name, batch_df)
    return store.append(
        table_name, deduplicate_batch(batch_df, store, table_name), batch_df.columns[0]
    ).read()


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where each batch appends a delta and `combine` merges the deltas at read time.

    Write cost thus scales with the batch rather than the table. Once there are `max_parts`
    deltas they are compacted into one, so `combine` must accept its own output.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    max_parts: int = 64

    def add(self, store: TableStore, delta_df: DataFrame) -> None:
        if self.name in store and len(store.paths(self.name)) >= self.max_parts:
            store.replace(
                self.name, self.combine(store[self.name].unionByName(delta_df))
            )
        else:
            store.append(self.name, delta_df)

    def read(self, store: TableStore) -> DataFrame:
        return self.combine(store[self.name])
