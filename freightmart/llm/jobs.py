"""Job entry points for a corpus: a directory with `documents`, `labels` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.llm import fingerprints, languages, quality_rules, recipe
from freightmart.llm.corpus import read_table
from freightmart.llm.lm_scoring import score_documents
from freightmart.llm.minhash import MinHash
from freightmart.llm.near_duplicates import find_near_duplicate_groups
from freightmart.llm.segmentations import Pieces
from freightmart.llm.substrings import remove_repeats
from freightmart.llm.text import extract_words
from freightmart.llm.tokens import get_tokenizer_path
from freightmart.llm.urls import RULE_SCHEMA, apply_url_rules
from freightmart.sources.literals import create_literal_df

LANGUAGE_TOKENIZER = "piece_bpe_32k.model"
# Each rule is (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def pack_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens and return one row per chunk."""
    packed = recipe.pack_training_sequences(
        read_table(spark, source, "documents"), tokenizers
    )
    chunks_df = packed.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return chunks_df.join(packed.sequences, ["sequence_id", "tier"]).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
    )


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources by their target weights and return the word count each document contributes."""
    return recipe.plan_training_mix(read_table(spark, source, "documents")).documents


def find_near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    documents = read_table(spark, source, "documents")
    return find_near_duplicate_groups(documents, MinHash(shingle_words, threshold))


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's fingerprint and estimated distinct shingle count."""
    sketches_df = fingerprints.fingerprint_documents(
        read_table(spark, source, "documents")
    )
    fingerprint = fingerprints.sketch_to_hex("sketch").alias("fingerprint")
    return sketches_df.select("doc_id", fingerprint, "n_shingles")


def filter_urls(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, source, "pages"), rules)


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag the documents to keep."""
    return recipe.compute_quality_scores(read_table(spark, source, "documents"), source)


def remove_repeated_passages(
    spark: SparkSession, source: str, window_words: int = 20
) -> DataFrame:
    """Deduplicate passages and return a SHA-256 digest of each document's remaining text."""
    deduped_df = remove_repeats(read_table(spark, source, "documents"), window_words)
    digest = F.sha2(F.array_join(extract_words("kept_text"), " "), 256)
    return deduped_df.select(
        "document.doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def apply_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document and list the rules it violates."""
    results_df = quality_rules.apply_rules(read_table(spark, source, "documents"))
    base_rules = F.lit([quality_rules.TOO_SHORT.name, quality_rules.REPETITIVE.name])
    return results_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def score_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    return score_documents(read_table(spark, source, "documents"), _in_fold(0, of=10))


def identify_languages(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all."""
    documents = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    pieces = Pieces.from_sentencepiece(
        get_tokenizer_path(LANGUAGE_TOKENIZER, tokenizers)
    )
    models = languages.train_language_models(documents.filter(~held_out), pieces)
    predictions_df = languages.identify_languages(documents, models)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
