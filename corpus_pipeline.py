"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.llm import recipe
from freightmart.llm.corpus import (
    deduplicate_by_id,
    read_table,
    materialize_for_join,
    exclude_ids,
)
from freightmart.llm.mixing import apply_mix
from freightmart.llm.near_duplicates import drop_near_duplicates
from freightmart.llm.substrings import remove_repeats
from freightmart.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Rows are deduplicated by id. Rows with a null id cannot be traced and are also dropped.
    """
    unique_docs = deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
    return exclude_ids(
        unique_docs,
        recipe.compute_quality_scores(unique_docs, sf_dir).filter("NOT kept"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the lowest id per group.

    Rows are deduplicated by id. Rows with a null id or no words are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of 20 or more words, and drop documents this leaves empty.

    Rows are deduplicated by id. Rows with no words removed, or with a null id, are unchanged.
    """
    cleaned = remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    trimmed_document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        trimmed_document = trimmed_document.withField(
            "n_chars", F.length("kept_text").cast("bigint")
        )
    document = F.when(F.col("n_removed") > 0, trimmed_document).otherwise(
        F.col("document")
    )
    return cleaned.select(F.inline(F.array(document)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, in training order.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return apply_mix(docs, recipe.plan_training_mix(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of each packed sequence with their token ids, step and device.

    Every row is packed, including duplicates. A null or empty text yields a single separator.
    """
    packed = recipe.pack_training_sequences(docs)
    assignments = materialize_for_join(
        packed.sequences.select("sequence_id", "step_id", "device")
    )
    assigned_segments = packed.pieces.join(assignments, "sequence_id")
    return assigned_segments.select(*packed.pieces.columns, "step_id", "device")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at `sf_dir`, writing each result to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
