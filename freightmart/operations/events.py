"""Derive expected shipment events, audit recorded events and measure stage durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import ratio
from freightmart.functions.dates import SECONDS_PER_HOUR, whole_seconds_between
from freightmart.model.business import EVENT_TYPES, MILESTONES
from freightmart.operators.counting import compute_distribution_stats
from freightmart.operators.ordered import OrderedGroups
from freightmart.operators.selection import deduplicate_feed


def derive_expected_events(shipments: DataFrame) -> DataFrame:
    """Return one row per milestone of each shipment's status, with a 1-based `step`."""
    steps = shipments.select(
        "shipment_id", F.posexplode(_expected_milestones()).alias("step", "event_type")
    )
    return steps.withColumn("step", F.col("step") + 1)


def audit_event_chains(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each shipment's recorded events with its milestones and assign a `verdict`.

    Events are aggregated to a count and the first event of each type, which avoids collecting or
    sorting a shipment's full history. This is sufficient because order is only checked when every
    milestone occurs exactly once.
    """
    first_events_expr = ", ".join(
        f"struct(min(occurred_at) FILTER (WHERE event_type = '{event_type}') AS occurred_at, "
        f"min(event_id) FILTER (WHERE event_type = '{event_type}') AS event_id, '{event_type}' AS kind)"
        for event_type in EVENT_TYPES
    )
    unique_events = deduplicate_feed(
        events, "event_id", "shipment_id", "event_type", "occurred_at"
    )
    event_summaries = unique_events.groupBy("shipment_id").agg(
        F.count("*").alias("events"), F.expr(f"array({first_events_expr}) AS firsts")
    )
    observed_types_expr = (
        "sort_array(filter(firsts, first -> first.event_id IS NOT NULL)).kind"
    )
    comparison = (
        shipments.filter(F.col("status").isin(*MILESTONES))
        .join(event_summaries, "shipment_id", "left")
        .withColumns(
            {
                "events": F.zeroifnull("events"),
                "milestones": _expected_milestones(),
                "seen": F.expr(f"coalesce({observed_types_expr}, array())"),
            }
        )
        .withColumn("missing", F.array_except("milestones", "seen"))
        .withColumn("extra_events", F.expr("events - size(milestones) + size(missing)"))
    )
    return comparison.selectExpr(
        "shipment_id",
        "status",
        "events",
        "size(missing) AS missing_steps",
        "get(missing, 0) AS first_missing",
        "extra_events",
        """CASE WHEN events = 0 THEN 'no_events'
                WHEN size(missing) > 0 THEN 'missing'
                WHEN extra_events > 0 THEN 'extra'
                WHEN seen != milestones THEN 'out_of_order'
                ELSE 'ok'
           END AS verdict""",
    )


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute duration statistics for each transition between consecutive event types."""
    order_columns = ["occurred_at", "event_id"]
    ordered_events = OrderedGroups.of(
        events.select("shipment_id", *order_columns, "event_type"),
        ["shipment_id"],
        order_columns,
    )
    transitions = (
        ordered_events.with_previous("previous", F.struct("event_type", "occurred_at"))
        .rows.filter("previous IS NOT NULL")
        .select(
            F.col("previous.event_type").alias("from_type"),
            F.col("event_type").alias("to_type"),
            whole_seconds_between("previous.occurred_at", "occurred_at").alias(
                "seconds"
            ),
        )
    )
    stage_stats = compute_distribution_stats(
        transitions, ["from_type", "to_type"], "seconds", bucket_width=SECONDS_PER_HOUR
    )
    return stage_stats.select(
        "from_type",
        "to_type",
        F.col("count").alias("transitions"),
        ratio(F.col("total"), F.col("count") * SECONDS_PER_HOUR, places=2).alias(
            "avg_hours"
        ),
        F.col("median").alias("median_seconds"),
        F.col("maximum").alias("max_seconds"),
    )


def _expected_milestones() -> Column:
    """Return the ordered milestones for the `status` column, or null for an unknown status."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN array({', '.join(map(repr, milestones))})"
        for status, milestones in MILESTONES.items()
    )
    return F.expr(f"CASE status {when_clauses} END")
