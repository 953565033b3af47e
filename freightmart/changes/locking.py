"""Optimistic locking for a batch of edits.

Each row's edits are evaluated in order. An edit succeeds only if its base version matches the
row's current version, which it then increments. Successful edits therefore form a chain: the
first edit based on the stored version, the first later edit based on the next version, and so on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.model.business import CHANGE_ORDER
from freightmart.operators.joins import join_skewed
from freightmart.operators.ordered import OrderedGroups, find_hot_keys
from freightmart.sources.scratch import materialize, write_scratch

MAX_EDITS_PER_ARRAY = 1_000


def find_successful_edits(edits: DataFrame, key: str) -> DataFrame:
    """Return the `change_id` of each successful edit, based on `base_version` and `stored_version`.

    Most keys have few edits, which are collected into an array and scanned in order. Hot keys
    with too many edits for an array are resolved with iterative joins instead.
    """
    edits = edits.filter("base_version >= stored_version").select(
        key, *CHANGE_ORDER, "base_version", "stored_version"
    )
    hot_keys = find_hot_keys(edits, [key], MAX_EDITS_PER_ARRAY)
    if hot_keys is None:
        return _resolve_with_arrays(edits, key)
    cold_key_results = _resolve_with_arrays(
        join_skewed(edits, hot_keys, key, "left_anti"), key
    )
    return cold_key_results.union(
        _resolve_with_pointer_doubling(
            join_skewed(edits, hot_keys, key, "left_semi"), key
        )
    )


def _resolve_with_arrays(edits: DataFrame, key: str) -> DataFrame:
    sorted_edits = F.sort_array(F.collect_list(F.struct(*CHANGE_ORDER, "base_version")))
    successful_ids_sql = """
        aggregate(
            edits,
            CAST(array() AS array<bigint>),
            (won, edit) -> IF(edit.base_version - stored_version = size(won),
                              array_append(won, edit.change_id),
                              won))"""
    edits_by_key = edits.groupBy(key, "stored_version").agg(sorted_edits.alias("edits"))
    return edits_by_key.selectExpr(f"explode({successful_ids_sql}) AS change_id")


def _resolve_with_pointer_doubling(edits: DataFrame, key: str) -> DataFrame:
    """Resolve chains by pointer doubling: n passes find each key's first 2^n successful edits."""
    successful_ids = (
        edits.filter("base_version = stored_version")
        .groupBy(key)
        .agg(F.min_by("change_id", F.struct(*CHANGE_ORDER)).alias("change_id"))
        .select("change_id")
    )
    pointers_part = write_scratch(_find_successors(edits, key))
    while pointers_part.rows:
        pointers = pointers_part.read()
        successful_ids = materialize(
            successful_ids.union(
                successful_ids.join(pointers, "change_id").select("lands_on")
            )
        )
        doubled_pointers = join_skewed(
            pointers.toDF("change_id", "via"),
            pointers.toDF("via", "lands_on"),
            "via",
            "inner",
        )
        pointers_part = write_scratch(doubled_pointers.drop("via"))
    return successful_ids


def _find_successors(edits: DataFrame, key: str) -> DataFrame:
    """Map each edit to its successor: the first later edit based on the next version.

    Each edit is emitted twice, under its base version (with `offer` set to its id) and under the
    version it would produce. With each version's rows in reverse chronological order, the last
    preceding non-null `offer` is the successor.
    """
    stack_expr = "stack(2, bigint(base_version), change_id, base_version + 1L, NULL) AS (version, offer)"
    stacked_edits = edits.selectExpr(key, *CHANGE_ORDER, stack_expr)
    descending_order = [F.desc(column) for column in CHANGE_ORDER]
    return (
        OrderedGroups.of(stacked_edits, [key, "version"], descending_order)
        .with_previous("lands_on", F.col("offer"))
        .rows.filter("offer IS NULL AND lands_on IS NOT NULL")
        .select("change_id", "lands_on")
    )
