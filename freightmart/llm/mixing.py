"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, concatenated once per epoch, and split into fixed-size
blocks. Slot i of the schedule looks up the i-th van der Corput point in the cumulative weights,
and the n-th slot assigned to a source reads that source's n-th block. As a result, any contiguous
range of the schedule matches the target mix to within a few blocks per source.

Operations on the sources table, which has one row per source, run in a single partition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightmart.llm.text import word_count
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize, write_scratch

# Prefix sums split each source into at least MIN_RANGES ranges of up to about RANGE_ROWS rows.
MIN_RANGES = 256
RANGE_ROWS = 100_000
# Number of bins for the cumulative weights. Binning turns the range lookup into an equi-join.
_CELLS = 4096

WeightFunction = Callable[[Column], Column]


class MixPlan(NamedTuple):
    """A plan for mixing sources. All sizes are in words.

    `sources`: one row per `source`, with its `source_size`, `weight` and `target`.
    `spans`: what each `slot` reads, as `n_words` of a document from `first_word` in an `epoch`.
    `documents`: one row per input row, with `doc_id`, `source`, `size`, the number of words
    `taken` across all epochs, and the source's size and target.
    """

    sources: DataFrame
    spans: DataFrame
    documents: DataFrame


def weights_by_name(weights: Mapping[str, float], default: float = 0) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to `default`."""
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    return lambda source: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(weights))[source_index % len(weights)]

    return get_weight


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `scale` times the word count of `documents` across sources in proportion to weight.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    to the other sources. Every source contributes its target, rounded to a whole word. The plan
    is deterministic for a given input.

    A null source is treated as a regular source. Documents without words have size 0 and are never
    selected, and long documents span several slots. Rows with duplicate or null IDs each count as
    a separate document. Empty input returns an empty plan.
    """
    if scale < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "A mix needs a scale of at least 0, one epoch and one word per block."
        )
    doc_sizes = write_scratch(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            word_count("text").alias("size"),
        )
    )
    sources = materialize(
        _compute_targets(doc_sizes.read(), weights, scale, max_epochs, block_words)
    )
    # Wrap the join key in a struct to make the join null-safe.
    docs_with_targets = join_skewed(
        doc_sizes.read().withColumn("key", F.struct("source")),
        sources.withColumn("key", F.struct("source")).drop("source"),
        "key",
    )
    blocks = _split_into_blocks(docs_with_targets, doc_sizes.rows, block_words, seed)
    spans = join_skewed(
        blocks, _build_schedule(sources), ["source_id", "block"], "inner"
    )
    selected_word_counts = spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        spans.select(
            "slot", "source", "doc_id", "size", "epoch", "first_word", "n_words"
        ),
        docs_with_targets.join(selected_word_counts, "row_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of `documents` in schedule order, once per epoch that selects them.

    Texts are never truncated: a document that straddles its source's target is included if its
    middle word is. Rows with the same source and ID, including a null ID, are selected together.
    """
    join_key = F.struct("doc_id", "source").alias("key")
    selected_slots = (
        plan.spans.filter("size div 2 BETWEEN first_word AND first_word + n_words - 1")
        .groupBy(join_key, "epoch")
        .agg(F.min("slot").alias("slot"))
    )
    keyed_docs = documents.select(join_key, F.struct("*").alias("row"))
    selected_docs = join_skewed(keyed_docs, materialize(selected_slots), "key", "inner")
    return selected_docs.orderBy("slot", "key").select("row.*")


def _compute_targets(
    doc_sizes: DataFrame,
    weights: WeightFunction,
    scale: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's `target`, its `quota` in whole words, and its range of points."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weights(F.col("source")).cast("double"))
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs

    # Water-filling: sources saturate in order of cap / weight. Each source's candidate level is the
    # remaining words per unit of weight if all earlier sources are saturated. The true level is
    # the maximum of these candidates.
    fill_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(all_rows) * scale - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    return (
        sources.withColumn(
            "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn(
            "target", F.least(cap, weight * F.zeroifnull(F.max("level").over(all_rows)))
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "n_blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
        )
        .withColumn("first_point", F.zeroifnull(F.sum("n_blocks").over(preceding)))
        .withColumn("source_id", F.row_number().over(fill_order))
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each `slot` to a source and that source's next `block`.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of the integers in
    [0, 2^k). A source that owns one point per block therefore gets exactly one slot per block.
    Points past the last source's range are skipped, so slot numbers are not consecutive.
    """
    num_points = sources.agg(F.sum("n_blocks")).first()[0] or 0
    num_bits = max(num_points - 1, 1).bit_length()
    bin_width = num_points // _CELLS + 1
    source_bins = sources.filter("n_blocks > 0").selectExpr(
        "source_id",
        "first_point",
        "n_blocks",
        f"""explode(sequence(
            first_point div {bin_width}, (first_point + n_blocks - 1) div {bin_width}
        )) AS cell""",
    )
    slots_per_range = 2**num_bits // _num_ranges(num_points) + 1
    slots = (
        sources.sparkSession.range(2**num_bits)
        .select(
            F.col("id").alias("slot"),
            van_der_corput(F.col("id"), num_bits).alias("point"),
        )
        .withColumn("cell", F.expr(f"point div {bin_width}"))
        .join(source_bins, "cell")
        .filter("point BETWEEN first_point AND first_point + n_blocks - 1")
        .selectExpr("source_id", "slot", f"slot div {slots_per_range} AS range")
    )
    return _with_prefix_sum(slots, "block", F.lit(1), "slot").select(
        "source_id", "block", "slot"
    )


def van_der_corput(index: Column, num_bits: int) -> Column:
    """Return the `index`-th van der Corput point times 2^num_bits, i.e. the bit-reversed index."""
    reversed_bits = (
        F.shiftleft(F.shiftright(index, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(reversed_bits, F.lit(0))


def _split_into_blocks(
    df: DataFrame, row_count: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle the documents and split them into one span per `block`, up to each source's quota."""
    shuffled = (
        df.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0, (quota - 1) div source_size)) AS epoch")
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
        .withColumn(
            "range", F.struct("epoch", F.pmod("draw", F.lit(_num_ranges(row_count))))
        )
    )
    with_offsets = _with_prefix_sum(
        shuffled, "begin", F.col("size"), "draw", "doc_id", "row_id"
    )
    return (
        with_offsets.filter("begin < quota")
        .withColumn("end", F.expr("least(begin + size, quota)"))
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, (end - 1) div {block_words})) AS block",
        )
        .withColumn("first_word", F.expr(f"greatest(block * {block_words} - begin, 0)"))
        .withColumn(
            "end_word", F.expr(f"least((block + 1) * {block_words}, end) - begin")
        )
        .withColumn("n_words", F.expr("end_word - first_word"))
    )


def _with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, *order_cols: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per source, ordered by `range` and `order_cols`.

    The window is partitioned by range, with the total of earlier ranges added as an offset. This
    avoids skew by spreading a large source over many tasks.
    """
    keys = ["source_id", "range"]
    range_window = Window.partitionBy("source_id").orderBy("range")
    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys, (F.sum("total").over(range_window) - F.col("total")).alias("carried")
    )
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("carried") + F.sum(value).over(row_window) - value
    return df.join(offsets, keys).withColumn(output_col, prefix_sum)


def _num_ranges(row_count: int) -> int:
    return max(MIN_RANGES, row_count // RANGE_ROWS)
