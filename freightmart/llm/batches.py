"""Run vectorized NumPy code over each partition's text in Arrow batches of a few megabytes."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from freightmart.sources.filesystem import FileSystem
from freightmart.sources.scratch import new_scratch_path

# Target text size per slice. Bounds worker memory, except that a document is never split.
SLICE_BYTES = 4 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_lock = Lock()
_shipped_app_ids: set[str] = set()


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each slice of `rows` to the columns returned by `func`. Requires a `text` column."""

    def map_slices(slices: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return map(func, slices)

    return map_text_partitions(rows, map_slices, schema)


def map_text_partitions(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Like `map_texts`, but call `func` once per partition so it can keep state across slices."""
    ship_package_to_workers(rows.sparkSession)
    max_bytes = slice_bytes or SLICE_BYTES

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _slice_batch(batch, max_bytes)
        )
        yield from map(pa.RecordBatch.from_pydict, func(slices))
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even if it is not installed there."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_path = Path(__file__).parents[1]
        # If this is not a directory, it is a --py-files archive, which Spark already distributes.
        if package_path.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package_path.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package_path.parent)),
                        module.read_bytes(),
                    )
            zip_path = new_scratch_path(spark, "library") + ".zip"
            FileSystem(spark, zip_path).create_file(zip_path, buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def _release_unused_memory() -> None:
    """Return freed memory to the OS so reused workers do not hold memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _slice_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(text_sizes)[:-1] // max_bytes
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return (batch.slice(start, length) for start, length in zip(starts, lengths))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text i is `codes[bounds[i]:bounds[i + 1]]`."""

    bounds: np.ndarray
    codes: np.ndarray
    # Distinct words, indexed by `codes`. Expensive operations run once per distinct word.
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        bounds = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(bounds, encoded.indices.to_numpy(), encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which has one value per vocabulary entry, over each text's words."""
        return sum_runs(vocab_values[self.codes], self.bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of `values[bounds[i]:bounds[i + 1]]` for each i, or 0 for an empty run."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
