"""Score texts with a log-bilinear language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent
tokens have dedicated embeddings, and the rest share an embedding by suffix. This factorizes as

    P(token | context) = P(symbol | context) * P(token | symbol)

where the first factor is neural and the second comes from counts of all training tokens.
Normalizing over a vocabulary of any size then takes one matrix product with a column per symbol.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import Words, map_texts, lengths_to_offsets, sum_runs
from freightmart.llm.log_bilinear import LogBilinear, TrainingConfig, train
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize

# Additive smoothing, applied to every token and to one extra entry for out-of-vocabulary tokens.
SMOOTHING = 0.1
# Maximum number of frequent tokens whose counts are broadcast. Rarer tokens are looked up by join.
BROADCAST_TOKENS = 2**19
_BROADCAST_TOKEN_BYTES = 48
_SUFFIX_LENGTH = 2
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


@dataclass(frozen=True)
class SymbolTable:
    """Symbols in ID order: `tokens` (end token first), suffixes in `endings`, then a catch-all."""

    tokens: list[str]
    endings: list[str]

    def __len__(self) -> int:
        return len(self.tokens) + len(self.endings) + 1

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH)
        suffix_indices = pc.index_in(suffixes, pa.array(self.endings, tokens.type))
        suffix_ids = pc.add(
            suffix_indices.fill_null(len(self.endings)), len(self.tokens)
        )
        token_ids = pc.index_in(tokens, pa.array(self.tokens, tokens.type)).cast(
            suffix_ids.type
        )
        return pc.coalesce(token_ids, suffix_ids).to_numpy().astype(np.int64)

    def ngrams(self, tokens: Words, context_size: int) -> np.ndarray:
        """Encode the n-gram ending at each token, left-padding each text with end tokens."""
        symbol_ids = self.of(tokens.vocabulary)[tokens.codes]
        positions = np.arange(len(symbol_ids)) - np.repeat(
            tokens.bounds[:-1], tokens.counts
        )
        return sum(
            np.where(positions >= lag, np.roll(symbol_ids, lag), 0) * len(self) ** lag
            for lag in range(context_size + 1)
        )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    num_token_vectors: int = 128,
    num_suffix_vectors: int = 128,
    context_size: int = 2,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    the log10 probability of the text under a smoothed unigram baseline (`base_score`) and under
    the model (`score`), and the model's `perplexity`.

    A null or empty text consists of only the end token, and long texts are not truncated. Every
    row is counted and scored, including duplicates and null IDs. A null `held_out` is treated as
    false. Ties in token count are broken lexicographically. Without training data both scores
    are 0, and empty input returns no rows.
    """
    if min(num_token_vectors, num_suffix_vectors, context_size) < 1:
        raise ValueError(
            "The model needs at least one vector of each kind and one of context."
        )
    if (num_token_vectors + num_suffix_vectors) ** (context_size + 1) >= 2**63:
        raise ValueError("N-grams of so many symbols do not fit into 64 bits.")
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    train_df = texts.filter("NOT held_out").select("text")
    vocabulary = materialize(_count_tokens(train_df))
    total_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    symbols, unigram_probs = _symbols(vocabulary, num_token_vectors, num_suffix_vectors)
    initial_model = LogBilinear.untrained(unigram_probs, context_size, training)
    model = train(
        initial_model,
        _count_ngrams(train_df, symbols, context_size),
        total_tokens,
        training,
    )

    partial_scores = _compute_partial_scores(
        texts, _collect_frequent_tokens(vocabulary), symbols, model
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", F.explode("rare_tokens").alias("token"))
    rare_scores = (
        join_skewed(rare_tokens, vocabulary, "token", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    base_score = (
        F.col("n_tokens") * oov_log_prob + F.col("gain") + F.zeroifnull("rare_gain")
    )
    score = base_score + F.col("lift")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    return Words(
        words.bounds + np.arange(len(words.bounds)),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = tokenize(batch["text"])
        return {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}

    partial_counts = map_texts(texts, count_batch, "token string, count bigint")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _count_ngrams(
    texts: DataFrame, symbols: SymbolTable, context_size: int
) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        ngrams = symbols.ngrams(tokenize(batch["text"]), context_size)
        return dict(zip(("ngram", "count"), np.unique(ngrams, return_counts=True)))

    partial_counts = map_texts(texts, count_batch, "ngram bigint, count bigint")
    return partial_counts.groupBy("ngram").agg(F.sum("count").alias("count"))


def _collect_frequent_tokens(vocabulary: DataFrame) -> pa.Table:
    """Collect counts of the most frequent short tokens, using a histogram to avoid a full sort."""
    short_tokens = vocabulary.filter(F.octet_length("token") <= _BROADCAST_TOKEN_BYTES)
    count_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(short_tokens.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_sizes = accumulate(bin_size for _, bin_size in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), size in zip(histogram, cumulative_sizes)
        if size <= BROADCAST_TOKENS
    ]
    return short_tokens.filter(count_bin.isin(top_bins)).toArrow()


def _symbols(
    vocabulary: DataFrame, num_token_vectors: int, num_suffix_vectors: int
) -> tuple[SymbolTable, np.ndarray]:
    """Build the symbol table and compute each symbol's smoothed unigram probability."""
    ranked_words = vocabulary.filter(F.col("token") != _END_TOKEN).orderBy(
        F.desc("count"), "token"
    )
    top_tokens = [
        _END_TOKEN,
        *(row.token for row in ranked_words.take(num_token_vectors - 1)),
    ]
    is_top_token = F.col("token").isin(top_tokens)
    symbol = F.when(is_top_token, F.col("token")).otherwise(
        F.right("token", F.lit(_SUFFIX_LENGTH))
    )
    symbol_counts = materialize(
        vocabulary.groupBy(is_top_token.alias("is_own"), symbol.alias("spelling")).agg(
            (F.sum("count") + SMOOTHING * F.count("*")).alias("mass")
        )
    )
    token_counts = dict(
        symbol_counts.filter("is_own").select("spelling", "mass").collect()
    )
    ranked_suffixes = symbol_counts.filter("NOT is_own").orderBy(
        F.desc("mass"), "spelling"
    )
    suffix_counts = dict(
        ranked_suffixes.select("spelling", "mass").take(num_suffix_vectors - 1)
    )
    other_suffixes = symbol_counts.filter(
        ~F.col("is_own") & ~F.col("spelling").isin(list(suffix_counts))
    )
    other_count = other_suffixes.agg(F.zeroifnull(F.sum("mass"))).first()[0] + SMOOTHING
    counts = np.array(
        [
            *(token_counts.get(token, 0) for token in top_tokens),
            *suffix_counts.values(),
            round(other_count, 6),
        ]
    )
    return SymbolTable(top_tokens, list(suffix_counts)), counts / counts.sum()


def _compute_partial_scores(
    texts: DataFrame,
    frequent_tokens: pa.Table,
    symbols: SymbolTable,
    model: LogBilinear,
) -> DataFrame:
    """Compute each text's `lift` over the unigram baseline and the `gain` of its frequent tokens.

    A token's `gain` is its log10 probability minus that of an out-of-vocabulary token.
    """
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        frequent_tokens.combine_chunks()
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = tokenize(batch["text"])
        indices = pc.index_in(tokens.vocabulary, broadcast_counts.value["token"])
        counts = broadcast_counts.value["count"].take(indices).fill_null(0).to_numpy()
        is_rare = (counts == 0)[tokens.codes]
        rare_offsets = lengths_to_offsets(is_rare)[tokens.bounds].astype(np.int32)
        log_lifts = model.log_lift(symbols.ngrams(tokens, model.context))
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": tokens.counts,
            "known": tokens.totals(counts > 0),
            "gain": tokens.totals(np.log10(counts / SMOOTHING + 1)),
            "lift": sum_runs(log_lifts, tokens.bounds) / math.log(10),
            "rare_tokens": pa.ListArray.from_arrays(
                rare_offsets, tokens.vocabulary.take(tokens.codes[is_rare])
            ),
        }

    score_schema = "n_tokens bigint, known bigint, gain double, lift double, rare_tokens array<string>"
    return map_texts(
        texts, score_batch, f"doc_id bigint, held_out boolean, {score_schema}"
    )
