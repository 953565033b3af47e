"""Match deliveries with their pickups, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightmart.functions.dates import whole_seconds_between
from freightmart.operators.joins import join_skewed, semi_join_batch
from freightmart.sources.scratch import materialize, write_scratch
from freightmart.sources.store import TableStore
from freightmart.streaming.sinks import append_new_rows, start

JOURNEYS_TABLE = "pickup_to_delivery"
MAX_JOURNEY_DAYS = 14
# A shipment with more pickups or deliveries than this in a period is salted across several tasks.
MAX_SCANS_PER_TASK = 500
_JOIN_KEYS = ["shipment_id", "period"]
_SCANS_TABLE = "pickups_and_deliveries"


def start_journeys(
    events: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Pair each delivery with every pickup in the prior 14 days and append to `pickup_to_delivery`.

    Each pair is written exactly once, by the batch containing whichever event arrives last.
    """
    scans = events.filter("event_type IN ('picked_up', 'delivered')").selectExpr(
        "event_id",
        "shipment_id",
        "event_type",
        "occurred_at",
        f"floor(unix_date(date(occurred_at)) / {MAX_JOURNEY_DAYS}) AS period",
    )
    store.create_like(_SCANS_TABLE, scans)
    store.create_like(
        JOURNEYS_TABLE,
        _join_pickups_to_deliveries(
            store[_SCANS_TABLE].withColumn("is_new", F.lit(True)), _JOIN_KEYS
        ),
    )

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        stored_scans = batch_store[_SCANS_TABLE]
        new_scans = append_new_rows(batch_df, batch_store, _SCANS_TABLE)
        min_period = new_scans.agg(F.min("period")).first()[0]
        if min_period is not None:
            existing_scans = semi_join_batch(
                new_scans,
                stored_scans.filter(F.col("period") >= min_period - 1),
                "shipment_id",
            )
            batch_store.append(
                JOURNEYS_TABLE, match_new_journeys(new_scans, existing_scans)
            )

    return start(JOURNEYS_TABLE, scans, store, write_batch, trigger_interval)


def match_new_journeys(new_scans: DataFrame, existing_scans: DataFrame) -> DataFrame:
    """Return the pickup-delivery pairs in which at least one event comes from `new_scans`.

    A period spans the maximum journey length, so a delivery is in its pickup's period or the next.
    Skewed (shipment, period) keys are salted over a grid: each pickup is replicated across one row
    of cells and each delivery across one column, so every pair is joined in exactly one cell.
    """
    periods_expr = (
        "IF(event_type = 'picked_up', array(period, period + 1), array(period))"
    )
    scans = materialize(
        new_scans.withColumn("is_new", F.lit(True))
        .unionByName(existing_scans.withColumn("is_new", F.lit(False)))
        .withColumn("period", F.explode(F.expr(periods_expr)))
    )
    grid_sizes = scans.groupBy(*_JOIN_KEYS).agg(
        F.expr(
            f"ceil(count_if(event_type = 'picked_up') / {MAX_SCANS_PER_TASK}) AS height"
        ),
        F.expr(
            f"ceil(count_if(event_type = 'delivered') / {MAX_SCANS_PER_TASK}) AS width"
        ),
    )
    skewed_keys = write_scratch(grid_sizes.filter("height * width > 1"))
    if not skewed_keys.rows:
        return _join_pickups_to_deliveries(scans, _JOIN_KEYS)
    salt_expr = """
        IF(event_type = 'picked_up',
           transform(sequence(0, width - 1), x -> pmod(xxhash64(event_id), height) * width + x),
           transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(event_id), width)))"""
    # Set the partition count explicitly, or AQE would coalesce this small input into one partition.
    num_partitions = int(scans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_scans = (
        join_skewed(scans, skewed_keys.read(), _JOIN_KEYS, "inner")
        .withColumn("cell", F.explode(F.expr(salt_expr)))
        .repartition(num_partitions, *_JOIN_KEYS, "cell")
    )
    unskewed_scans = join_skewed(scans, skewed_keys.read(), _JOIN_KEYS, "left_anti")
    return _join_pickups_to_deliveries(unskewed_scans, _JOIN_KEYS).union(
        _join_pickups_to_deliveries(salted_scans, [*_JOIN_KEYS, "cell"])
    )


def _join_pickups_to_deliveries(scans: DataFrame, join_keys: list[str]) -> DataFrame:
    pickups = scans.filter("event_type = 'picked_up'").selectExpr(
        *join_keys,
        "event_id AS pickup_event_id",
        "occurred_at AS picked_up_at",
        "is_new AS new_pickup",
    )
    deliveries = scans.filter("event_type = 'delivered'").selectExpr(
        *join_keys,
        "event_id AS delivery_event_id",
        "occurred_at AS delivered_at",
        "is_new",
    )
    timestamp_columns = ("picked_up_at", "delivered_at")
    return (
        pickups.join(deliveries, join_keys)
        .filter("new_pickup OR is_new")
        .filter(
            f"delivered_at BETWEEN picked_up_at AND picked_up_at + INTERVAL {MAX_JOURNEY_DAYS} DAYS"
        )
        .select(
            "shipment_id",
            "pickup_event_id",
            "delivery_event_id",
            *timestamp_columns,
            whole_seconds_between(*timestamp_columns).alias("transit_seconds"),
        )
    )
