"""Identify languages using unigram models over a shared, fixed vocabulary of subword pieces.

Each language has its own piece probabilities, trained with expectation-maximization (EM) as in
Kudo, "Subword Regularization" (2018). The likelihood of a text is summed over all segmentations,
so each language can favor a different segmentation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import (
    Words,
    map_text_partitions,
    map_texts,
    lengths_to_offsets,
)
from freightmart.llm.segmentations import MIN_PROBABILITY, Lattice, Pieces
from freightmart.sources.scratch import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model, which has one probability per language and piece.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models with one row of `probabilities` over `pieces` per language, sorted by name."""

    pieces: Broadcast
    languages: list[str]
    probabilities: np.ndarray


def train_language_models(
    documents: DataFrame, pieces: Pieces, iterations: int = 3
) -> LanguageModels:
    """Train on the full `text` of every row with a non-null `lang`, including duplicates.

    Pieces never span word boundaries, so the EM iterations only read aggregated word counts.
    Languages whose texts contain no letters are skipped.
    """
    labeled_df = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    word_counts = materialize(
        map_texts(labeled_df, _count_words, "lang string, text string, count bigint")
        .groupBy("lang", "text")
        .agg(F.sum("count").alias("count"))
    )
    lang_rows = word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages to learn.")
    uniform_probs = np.full((len(lang_rows), len(pieces)), 1 / len(pieces))
    pieces_bc = documents.sparkSession.sparkContext.broadcast(pieces)
    models = LanguageModels(
        pieces_bc, sorted(row.lang for row in lang_rows), uniform_probs
    )
    for _ in range(iterations if lang_rows else 0):
        models = _run_em_step(models, word_counts)
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each `doc_id` with its most likely language (`lang_pred`) and posterior (`score`).

    Prediction uses only the full text and a uniform prior; ties go to the language that sorts
    first. Text that is null or has no letters gets `und` with a score of 0, as does all text if
    no languages were trained. Every input row gets a result, including duplicate and null IDs.
    """
    probs_bc = documents.sparkSession.sparkContext.broadcast(models.probabilities)
    pieces_bc = models.pieces
    labels = pa.array([UNDETERMINED, *models.languages])

    def predict_batch(batch: pa.RecordBatch) -> dict:
        words = extract_letter_words(batch["text"])
        label_ids = np.zeros(len(batch), np.int64)
        scores = np.zeros(len(batch))
        if len(probs_bc.value):
            lattice = Lattice(words.vocabulary, pieces_bc.value)
            log_probs = np.array(
                [
                    words.totals(lattice.log_likelihoods(probs))
                    for probs in probs_bc.value
                ]
            )
            has_words = words.counts > 0
            label_ids[has_words] = log_probs.argmax(axis=0)[has_words] + 1
            scores[has_words] = (
                1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)[has_words]
            )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(label_ids),
            "score": scores,
        }

    texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    return map_texts(
        texts_df, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def extract_letter_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, lowercased and reduced to letters and diacritics."""
    words = Words.of(texts)
    is_alpha = pc.utf8_is_alpha(words.vocabulary)
    non_alpha_words = words.vocabulary.filter(pc.invert(is_alpha))
    stripped = pc.replace_substring_regex(non_alpha_words, r"^\PL+|[^\pL\pM]+", "")
    normalized = pc.utf8_lower(
        pc.replace_with_mask(words.vocabulary, pc.invert(is_alpha), stripped)
    )
    has_letter = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
    encoded = normalized.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes[has_letter]]
    return Words(
        lengths_to_offsets(has_letter)[words.bounds], codes, encoded.dictionary
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = extract_letter_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_id_per_word = np.repeat(languages.indices.to_numpy(), words.counts)
    pair_keys = (
        words.codes.astype(np.int64) * len(languages.dictionary) + lang_id_per_word
    )
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    word_ids, lang_ids = np.divmod(unique_keys, len(languages.dictionary))
    return {
        "lang": languages.dictionary.take(lang_ids),
        "text": words.vocabulary.take(word_ids),
        "count": counts,
    }


def _run_em_step(models: LanguageModels, word_counts: DataFrame) -> LanguageModels:
    """Run one EM iteration: compute expected piece counts per partition, then sum and normalize."""
    probs_bc = word_counts.sparkSession.sparkContext.broadcast(models.probabilities)
    pieces_bc = models.pieces
    languages = models.languages

    def compute_expected_counts(slices: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros_like(probs_bc.value)
        for batch in slices:
            for lang in pc.unique(batch["lang"]):
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                lang_id = languages.index(lang.as_py())
                lattice = Lattice(lang_batch["text"], pieces_bc.value)
                counts[lang_id] += lattice.expected_counts(
                    probs_bc.value[lang_id], lang_batch["count"].to_numpy()
                )
        nonzero_indices = np.flatnonzero(counts)
        yield {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}

    partial_counts = map_text_partitions(
        word_counts, compute_expected_counts, "cell bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = np.zeros_like(models.probabilities)
    piece_counts.ravel()[total_counts["cell"].to_numpy()] = total_counts[
        "uses"
    ].to_numpy()
    probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    smoothed_probs = (
        probs * (1 - MIN_PROBABILITY * piece_counts.shape[1]) + MIN_PROBABILITY
    )
    return LanguageModels(pieces_bc, languages, smoothed_probs)
