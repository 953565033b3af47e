"""Score document quality with a text classifier and hierarchical empirical Bayes site priors.

A logistic regression on a few text statistics provides the evidence for each document. The rate of
good documents is then estimated for the corpus, for each host (shrunk towards the corpus) and for
each path of a host (shrunk towards that host). The shrinkage at each level is estimated from the
between-group variance. The path-level rate is the prior that the text evidence updates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import Words, to_list_array, map_texts, window_hashes
from freightmart.llm.text import null_to_empty
from freightmart.llm.urls import url_host, url_path
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize

# Maximum number of labelled documents used to fit the classifier, sampled by a hash of their id.
MAX_TRAINING_ROWS = 100_000
# The fraction of words matching each pattern is a feature.
WORD_PATTERNS = (
    r"[#*$%&|<>{}=_~^\\]",
    r"[!?]",
    r"[.,;:]$",
    r"\pN",
    r"^\PL*$",
    r"\p{Lu}{2}",
    r"^.{1,3}$",
)
# The fraction of repeated word n-grams of each size is also a feature.
REPEAT_WIDTHS = (1, 2, 4)
_NUM_FEATURES = len(WORD_PATTERNS) + len(REPEAT_WIDTHS) + 3
# Bounds on the strength of a prior, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model and the base rate of good documents in its training set."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> "Classifier":
        """Fit by Newton's method on standardised features. With no training rows, predict good."""
        base_rate = (labels.sum() + 2) / (len(labels) + 3)
        if len(np.unique(labels)) < 2:
            return cls(
                np.zeros(_NUM_FEATURES), np.log(base_rate / (1 - base_rate)), base_rate
            )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-3)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * coefs)
            coefs += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / std
        return cls(weights, coefs[-1] - weights @ mean, base_rate)

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * float(weight) for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(float(self.intercept)))


def extract_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, for use as `host` and `path`."""
    return url_host(url), F.regexp_extract(url_path(url), r"^/([^/]*)/", 1)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each `doc_id` with its `host`, `path`, quality probabilities and `kept` flag.

    `labels` assigns a `quality` of 0 or 1 to a subset of ids. `text_score` depends only on the
    text, `host_prior` and `path_prior` on the site's other documents, and `score` on both.

    A null host or path is treated as an empty string. Text with no words scores 0 and is rejected,
    and long text is not truncated. Every row is scored, including duplicates and null ids, and a
    score equal to the threshold is kept. Null labels are ignored; with no labels, every text that
    has words is kept. Empty input returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty(host), null_to_empty(path), "text"
    )
    featurized = materialize(
        _extract_features(texts.toDF("doc_id", "host", "path", "text"))
    )
    classifier = _train(featurized.filter("has_words"), labels, max_training_rows)
    scored = featurized.withColumn("log_odds", classifier.log_odds(F.col("features")))
    scored = scored.withColumn(
        "text_score", F.when(F.col("has_words"), _sigmoid(F.col("log_odds")))
    )

    log_likelihood_ratio = F.col("log_odds") - _logit(
        F.lit(float(classifier.base_rate))
    )
    score = _sigmoid(_logit(F.col("path_prior")) + log_likelihood_ratio)
    return (
        with_site_priors(scored.drop("features"))
        .fillna(0.0, "text_score")
        .withColumn("score", F.when(F.col("has_words"), score).otherwise(0.0))
        .withColumn("kept", F.col("has_words") & (F.col("score") >= threshold))
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_prior",
            "path_prior",
            "score",
            "kept",
        )
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`, the posterior means of `text_score` for each row's site.

    The estimates are leave-one-out, so a row's own score is not counted twice. Null scores are
    ignored.
    """
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            F.count("text_score").alias("path_size"),
            F.zeroifnull(F.sum("text_score")).alias("path_good"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    total_size, total_good = path_stats.agg(
        F.sum("path_size"), F.sum("path_good")
    ).first()
    global_mean = F.lit(((total_good or 0) + 1) / ((total_size or 0) + 2))
    site_stats = join_skewed(path_stats, host_stats, "host")
    host_strength = _estimate_prior_strength(host_stats, "host", global_mean)
    path_strength = _estimate_prior_strength(
        site_stats, "path", _posterior_mean("host", global_mean, host_strength)
    )
    row_score = F.col("text_score")
    return (
        join_skewed(scored, site_stats, ["host", "path"])
        .withColumn(
            "host_prior", _posterior_mean("host", global_mean, host_strength, row_score)
        )
        .withColumn(
            "path_prior",
            _posterior_mean("path", F.col("host_prior"), path_strength, row_score),
        )
    )


def _posterior_mean(
    level: str, prior: Column, strength: float, held_out: Column | None = None
) -> Column:
    score_sum = F.col(f"{level}_good")
    size = F.col(f"{level}_size")
    if held_out is not None:
        score_sum = score_sum - F.zeroifnull(held_out)
        size = size - held_out.isNotNull().cast("int")
    return (score_sum + strength * prior) / (size + strength)


def _estimate_prior_strength(group_stats: DataFrame, level: str, mean: Column) -> float:
    """Estimate the beta prior's pseudo-count by the method of moments.

    The number of good documents out of n has mean n m and variance n m (1 - m) (1 + (n - 1) r),
    where r = 1 / (strength + 1). The overdispersion relative to r = 0 determines r.
    """
    size = F.col(f"{level}_size").cast("double")
    variance = mean * (1 - mean)
    excess_variance = F.sum(
        (F.col(f"{level}_good") - size * mean) ** 2 - size * variance
    )
    correlation = group_stats.agg(
        F.try_divide(excess_variance, F.sum(size * (size - 1) * variance))
    ).first()[0]
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return max(1 / max(correlation or 0, 1 / (max_strength + 1)) - 1, min_strength)


def _train(featurized: DataFrame, labels: DataFrame, max_rows: int) -> Classifier:
    labels = labels.filter("quality IS NOT NULL")
    # Downsample first, so the task that applies the limit receives few more rows than it keeps.
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(labels.count() or 1)) < 2 * max_rows
    sampled_labels = (
        labels.filter(is_sampled).groupBy("doc_id").agg(F.avg("quality").alias("good"))
    )
    sample = (
        join_skewed(featurized, sampled_labels, "doc_id", "inner")
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_rows)
        .select("features", "good")
        .toArrow()
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    return Classifier.fit(features, sample["good"].to_numpy())


def _extract_features(texts: DataFrame) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        passthrough = {name: batch[name] for name in ("doc_id", "host", "path")}
        return passthrough | {
            "has_words": words.counts > 0,
            "features": to_list_array(compute_text_features(words)),
        }

    schema = "doc_id bigint, host string, path string, has_words boolean, features array<double>"
    return map_texts(texts, featurize_batch, schema)


def compute_text_features(words: Words) -> np.ndarray:
    """Return one feature row per text: pattern and repeat ratios, word length and word count."""
    pattern_masks = (
        pc.match_substring_regex(words.vocabulary, pattern) for pattern in WORD_PATTERNS
    )
    word_metrics = (*pattern_masks, pc.utf8_length(words.vocabulary))
    *match_counts, char_counts = (
        words.totals(metric.to_numpy(zero_copy_only=False)) for metric in word_metrics
    )
    hashes = words.hashes()
    repeat_counts = [
        _count_repeated_ngrams(hashes, words.bounds, width) for width in REPEAT_WIDTHS
    ]
    word_counts = np.maximum(words.counts, 1)
    sqrt_ratios = np.sqrt(np.array([*match_counts, *repeat_counts]) / word_counts)
    return np.column_stack(
        [
            *sqrt_ratios,
            np.log1p(char_counts / word_counts),
            np.log(word_counts),
            word_counts**-0.5,
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> list[int]:
    """Count the n-grams of `width` words in each text that duplicate an earlier one."""
    ngram_hashes = window_hashes(hashes, width)
    ends = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    sorted_per_text = (
        np.sort(ngram_hashes[start:end]) for start, end in zip(bounds, ends)
    )
    return [np.count_nonzero(ngrams[1:] == ngrams[:-1]) for ngrams in sorted_per_text]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))
