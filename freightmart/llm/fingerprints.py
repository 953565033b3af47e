"""Bottom-k text sketches (Broder, 1997), implemented with built-in Spark functions only.

A sketch is the sorted array of the k smallest hashes of a text's word shingles. The k smallest
hashes across two sketches form the sketch of the union, so chunks can be sketched independently
and merged. A sketch with fewer than k hashes contains the full set, so its estimates are exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightmart.llm.text import let, extract_words

_EMPTY_SKETCH = "CAST(array() AS array<bigint>)"


@dataclass(frozen=True)
class BottomK:
    """Column expressions that build, merge and compare sketches of up to `size` hashes.

    Null or empty text yields an empty sketch, and text shorter than `shingle_words` is treated as
    a single shingle. Long text is processed in chunks of `part_shingles` shingles, which does not
    affect the result.
    """

    size: int = 64
    shingle_words: int = 5
    part_shingles: int = 4096

    def sketch(self, text: Column | str) -> Column:
        def sketch_words(words: Column) -> Column:
            n_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))

            def hash_chunk(chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + self.part_shingles - 1, n_shingles),
                )
                return F.transform(
                    starts,
                    lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
                )

            merged = F.aggregate(
                F.sequence(F.lit(1), n_shingles, F.lit(self.part_shingles)),
                F.expr(_EMPTY_SKETCH),
                lambda acc, chunk_start: self.merge(acc, hash_chunk(chunk_start)),
            )
            return F.when(F.size(words) > 0, merged).otherwise(F.expr(_EMPTY_SKETCH))

        return let(extract_words(text), sketch_words)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count as (k - 1) / the k-th hash normalized to [0, 1]."""
        normalized_max = (F.array_max(sketch).cast("double") + 2.0**63) / 2.0**64
        estimate = F.try_divide(F.lit(self.size - 1), normalized_max)
        return F.when(F.size(sketch) < self.size, F.size(sketch)).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        return self._shared_among(F.array_union(left, right), left, right, F.lit(1.0))

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of shingles in `left` that are also in `right`.

        Returns 1 if `left` is empty, and null if `right` is so much larger that no hash of `left`
        falls within the range its sketch covers.
        """
        return self._shared_among(left, left, right, F.when(F.size(left) == 0, 1.0))

    def _shared_among(
        self, hashes: Column, left: Column, right: Column, default: Column
    ) -> Column:
        # Both sketches contain every hash of their sets up to the smaller of their k-th hashes.
        kth_hashes = (F.get(sketch, self.size - 1) for sketch in (left, right))
        threshold = F.least(*kth_hashes, F.lit(2**63 - 1))
        sample_size = let(
            threshold,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), sample_size), default
        )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Return the `sketch` and estimated `n_shingles` per row, including duplicate and null IDs."""
    sketches_df = documents.select("doc_id", sketcher.sketch("text").alias("sketch"))
    return sketches_df.withColumn(
        "n_shingles", sketcher.distinct_count(F.col("sketch"))
    )


def fingerprint_groups(
    df: DataFrame, key: str, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Return the merged `sketch` and `n_shingles` of the texts for each `key`, which may be null.

    Each task keeps only its k smallest hashes per key, so a hot key costs at most k rows per task.
    """
    hashes_df = df.select(
        F.col(key).alias("key"), F.explode_outer(sketcher.sketch("text"))
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("col"))
    )
    bottom_k_df = (
        hashes_df.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sketcher.size)
    )
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("col")).alias("sketch")
    )
    return merged_df.select("*", sketcher.distinct_count(F.col("sketch"))).toDF(
        key, "sketch", "n_shingles"
    )
