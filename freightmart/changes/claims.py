"""Resolve claims on unique values, such as emails, as if they were processed sequentially.

A claim's outcome depends on the earlier claims of all owners: a value is released only when its
holder changes to another value, and that change may itself be rejected. To avoid replaying all
claims in a single task, this module uses fixed-point iteration. Every claim starts as granted and
is re-evaluated against the assumed outcomes of earlier claims until no outcome changes. Each pass
corrects the earliest wrong outcome, so the result matches a sequential replay. The number of
passes depends on the longest chain of dependent rejections.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from freightmart.operators.joins import join_skewed, semi_join_batch
from freightmart.operators.ordered import OrderedGroups
from freightmart.sources.scratch import materialize


def find_rejected_claims(claims: DataFrame, current_values: DataFrame) -> DataFrame:
    """Return the `turn` of each claim whose `value` is held only by other owners at that point.

    `current_values` has each `owner`'s value before the first claim. `turn` is a unique sort key.
    """
    holder_counts = (
        semi_join_batch(claims, current_values, "value").groupBy("value").count()
    )
    claims = join_skewed(claims, holder_counts.toDF("value", "first_holders"), "value")
    claims = join_skewed(claims, current_values.toDF("owner", "first_value"), "owner")
    outcomes = materialize(claims.withColumn("granted", F.lit(True)))
    while True:
        observation = Observation()
        changed_count = F.expr("count(IF(granted != presumed, 1, NULL)) AS overturned")
        outcomes = materialize(
            _evaluate_claims(outcomes)
            .observe(observation, changed_count)
            .drop("presumed")
        )
        if not observation.get["overturned"]:
            return outcomes.filter("NOT granted").select("turn")


def _evaluate_claims(outcomes: DataFrame) -> DataFrame:
    """Recompute `granted` from earlier claims' outcomes, keeping the old value as `presumed`."""
    transitions = (
        OrderedGroups.of(outcomes, ["owner"], ["turn"])
        .with_previous("held", F.when(F.col("granted"), F.col("value")))
        .rows.withColumn("held", F.coalesce("held", "first_value"))
    )
    other_columns = [column for column in transitions.columns if column != "value"]
    entries = transitions.selectExpr(
        *other_columns,
        "value = held AS stays",
        "stack(2, true, value, 1, false, held, -1) AS (is_claim, entry, gain)",
    ).filter("is_claim OR (granted AND NOT stays)")
    holder_delta = F.expr("IF(granted AND NOT stays, gain, 0)")
    return (
        OrderedGroups.of(materialize(entries), ["entry"], ["turn"])
        .with_sum_before("gained", holder_delta)
        .rows.filter("is_claim")
        .selectExpr(
            "turn",
            "owner",
            "entry AS value",
            "first_holders",
            "first_value",
            "granted AS presumed",
            "stays OR zeroifnull(first_holders) + gained <= 0 AS granted",
        )
    )
