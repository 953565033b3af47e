"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into
a predicted embedding. Its dot product with a symbol's embedding scores how much more likely that
symbol is than its unigram probability. Training discriminates observed symbols from unigram noise
samples, which avoids the normalization over all symbols; scoring normalizes exactly.

An n-gram is encoded as a base-V integer with one digit per symbol, where V is the symbol count.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import lengths_to_offsets, run_indices
from freightmart.sources.scratch import write_scratch

# Target number of distinct n-grams per training shard.
SHARD_NGRAMS = 500_000
_BATCH_CONTEXTS = 256
_SCORING_CONTEXTS = 4096


class TrainingConfig(NamedTuple):
    """Hyperparameters. Per sweep, each shard runs at least `steps` steps and one full epoch."""

    dimensions: int = 24
    noise_samples: int = 128
    sweeps: int = 3
    steps: int = 200
    learning_rate: float = 0.02
    # Precision of a Gaussian prior on the parameters, to limit overfitting on a small corpus.
    weight_decay: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class LogBilinear:
    """Predicts a symbol from the previous `context` symbols, given unigram frequencies `shares`."""

    shares: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, context_size: int, training: TrainingConfig
    ) -> "LogBilinear":
        num_params = (
            len(unigram_probs) * (training.dimensions + 1)
            + context_size * training.dimensions**2
        )
        model = cls(
            unigram_probs, context_size, training.dimensions, np.zeros(num_params)
        )
        embeddings, _, matrices = model._parts(model.parameters)
        embeddings += np.random.default_rng(training.seed).normal(
            0, 0.05, embeddings.shape
        )
        matrices += np.eye(training.dimensions) / context_size
        return model

    def scores(self, contexts: np.ndarray) -> np.ndarray:
        """Return the unnormalized log lift for each context and symbol."""
        return self._predict(self._symbols(contexts))[1]

    def log_lift(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ln P(symbol | context) - ln P(symbol) for each n-gram, normalized exactly."""
        contexts, targets = np.divmod(ngrams, len(self.shares))
        encoded = pa.array(contexts).dictionary_encode()
        unique_contexts = encoded.dictionary.to_numpy()
        context_ids = encoded.indices.to_numpy()
        batch_ids = context_ids // _SCORING_CONTEXTS
        log_lifts = np.empty(len(ngrams))
        for batch_id, start in enumerate(
            range(0, len(unique_contexts), _SCORING_CONTEXTS)
        ):
            scores = self.scores(unique_contexts[start : start + _SCORING_CONTEXTS])
            scores -= np.log(np.exp(scores) @ self.shares)[:, None]
            indices = np.flatnonzero(batch_ids == batch_id)
            log_lifts[indices] = scores[context_ids[indices] - start, targets[indices]]
        return log_lifts

    def gradient(
        self, contexts: np.ndarray, seen: np.ndarray, noise_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive log-likelihood.

        `seen[i, s]` is the observed count of symbol s after context i. All observed tokens share
        the same noise sample, in which s was drawn `noise_counts[s]` times.
        """
        context_symbols = self._symbols(contexts)
        predictions, scores = self._predict(context_symbols)
        data_probs = 1 / (1 + noise_counts.sum() * np.exp(-scores))
        grad_scores = (
            seen * (1 - data_probs)
            - np.outer(seen.sum(axis=1), noise_counts) * data_probs
        )

        embeddings, _, matrices = self._parts(self.parameters)
        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_biases, grad_matrices = self._parts(gradient)
        grad_embeddings += grad_scores.T @ predictions
        grad_biases += grad_scores.sum(axis=0)
        grad_predictions = grad_scores @ embeddings
        for position, symbol_ids in enumerate(context_symbols):
            grad_matrices[position] = embeddings[symbol_ids].T @ grad_predictions
            np.add.at(
                grad_embeddings, symbol_ids, grad_predictions @ matrices[position].T
            )
        return gradient

    def _predict(
        self, context_symbols: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        embeddings, biases, matrices = self._parts(self.parameters)
        predictions = sum(
            embeddings[ids] @ matrix for ids, matrix in zip(context_symbols, matrices)
        )
        return predictions, predictions @ embeddings.T + biases

    def _symbols(self, contexts: np.ndarray) -> list[np.ndarray]:
        base = len(self.shares)
        return [contexts // base**position % base for position in range(self.context)]

    def _parts(
        self, flat_params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split an array shaped like `parameters` into views of embeddings, biases and matrices."""
        num_symbols = len(self.shares)
        dim = self.dimensions
        embeddings, biases, matrices = np.split(
            flat_params, [num_symbols * dim, num_symbols * (dim + 1)]
        )
        return embeddings.reshape(-1, dim), biases, matrices.reshape(-1, dim, dim)


def train(
    model: LogBilinear, counts: DataFrame, total_tokens: int, training: TrainingConfig
) -> LogBilinear:
    """Fit `model` to a corpus of `total_tokens` tokens, given the `count` of each distinct `ngram`.

    The counts are hash-partitioned into shards by context. In each sweep, every shard trains a
    copy of the model, and the parameters are averaged, weighted by each shard's token count.
    """
    staged_counts = write_scratch(counts)
    if not staged_counts.rows:
        return replace(model, parameters=np.zeros_like(model.parameters))
    num_shards = -(-staged_counts.rows // SHARD_NGRAMS)
    context = F.expr(f"ngram div {len(model.shares)}")
    shard_id = F.pmod(F.xxhash64(context), F.lit(num_shards))
    sharded_df = (
        staged_counts.read()
        .withColumn("shard", shard_id)
        .repartition(num_shards, "shard")
    )
    for sweep in range(training.sweeps):
        model = _run_averaged_sweep(model, sharded_df, total_tokens, training, sweep)
    return model


def _run_averaged_sweep(
    model: LogBilinear,
    sharded_df: DataFrame,
    total_tokens: int,
    training: TrainingConfig,
    sweep: int,
) -> LogBilinear:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ngram")
        ngrams = shard["ngram"].to_numpy()
        counts = shard["count"].to_numpy()
        rng = np.random.default_rng([training.seed, sweep, shard["shard"][0].as_py()])
        learning_rate = training.learning_rate / (sweep + 1)
        params = _run_adam(
            model, ngrams, counts, total_tokens, training, learning_rate, rng
        )
        return pa.table(
            {
                "place": np.arange(len(params)),
                "value": params * counts.sum() / total_tokens,
            }
        )

    # Sum as decimals so the result is independent of row order and training is reproducible.
    averaged_params = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, "place bigint, value double")
        .groupBy("place")
        .agg(F.expr("double(sum(CAST(value AS decimal(24, 16)))) AS value"))
        .toArrow()
    )
    return replace(
        model, parameters=averaged_params.sort_by("place")["value"].to_numpy()
    )


def _run_adam(
    model: LogBilinear,
    ngrams: np.ndarray,
    counts: np.ndarray,
    total_tokens: int,
    training: TrainingConfig,
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run Adam on mini-batches of contexts and return the parameters. `ngrams` must be sorted."""
    num_symbols = len(model.shares)
    contexts, ngrams_per_context = np.unique(ngrams // num_symbols, return_counts=True)
    offsets = lengths_to_offsets(ngrams_per_context)
    batches_per_epoch = -(-len(contexts) // _BATCH_CONTEXTS)
    batches = [
        batch
        for _ in range(-(-training.steps // batches_per_epoch))
        for batch in np.array_split(rng.permutation(len(contexts)), batches_per_epoch)
    ]
    tokens_per_batch = counts.sum() / batches_per_epoch
    parameters = model.parameters.copy()
    model = replace(model, parameters=parameters)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, batch in enumerate(batches, 1):
        ngram_indices = run_indices(offsets[batch], ngrams_per_context[batch])
        observed_counts = np.zeros((len(batch), num_symbols))
        row_indices = np.repeat(np.arange(len(batch)), ngrams_per_context[batch])
        observed_counts[row_indices, ngrams[ngram_indices] % num_symbols] = counts[
            ngram_indices
        ]
        noise_counts = rng.multinomial(training.noise_samples, model.shares)
        gradient = (
            model.gradient(contexts[batch], observed_counts, noise_counts)
            / tokens_per_batch
        )
        gradient -= training.weight_decay / total_tokens * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters += learning_rate * (1 - (step - 1) / len(batches)) * update
    return parameters
