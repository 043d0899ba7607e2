"""Helpers for running vectorized Python over blocks of text with bounded memory per task."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybeam.llm.columns import named

# Target block size, in bytes for strings or elements for lists. A single value is never split.
BLOCK_SIZE = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

MetricsFn = Callable[[Iterator[pa.Array]], Iterator[Mapping[str, object]]]


@dataclass(frozen=True)
class _CloudPickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with cloudpickle, so executors need not install its code."""
    return spark.sparkContext.broadcast(_CloudPickleWrapper(model))


def split_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into index ranges that each sum to at most `limit`, excluding the last item."""
    block_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_blocks(
    arrays: Iterable[pa.Array], limit: int = BLOCK_SIZE
) -> Iterator[pa.Array]:
    """Yield bounded-size slices of string or list arrays, which must not contain nulls."""
    for values in arrays:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for start, stop in split_ranges(length_fn(values).to_numpy(), limit):
            yield values[start:stop]
        # Arrow's memory pool retains freed memory, which NumPy's allocator cannot reuse.
        pa.default_memory_pool().release_unused()


def with_batch_metrics(
    df: DataFrame,
    values: Column,
    schema: StructType,
    metrics_fn: MetricsFn,
    limit: int = BLOCK_SIZE,
) -> DataFrame:
    """Add or replace the columns in `schema` without a shuffle.

    `metrics_fn` receives a task's `values` as an iterator of blocks and yields the new columns
    for each block. All other columns stay in the JVM. As a side effect, this sets the session's
    maximum Arrow batch size if it is not already configured.
    """
    # Sending a batch to Python holds three off-heap copies of it, and the default size is 64 MB.
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "8m")
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in metrics_fn(iter_blocks(batches, limit)):
            yield pa.RecordBatch.from_pydict(
                dict(columns), arrow_schema
            ).to_struct_array()

    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in schema.names
    ]
    # Wrap the UDF in a generator expression so it runs once, even if a later filter uses its result.
    return df.select(
        *passthrough_cols, F.inline_outer(F.array(compute_metrics(values)))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group flat `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded tokens for a block of texts.

    String operations only need to run on the dictionary, `distinct`.
    """

    distinct: pa.Array
    codes: np.ndarray
    """Index into `distinct` for each token."""
    owners: np.ndarray
    """Index of the source text for each token."""
    sizes: np.ndarray
    """Token count for each text."""

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        """Build from one list of strings per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        sizes = token_lists.value_lengths().to_numpy()
        text_indices = np.repeat(np.arange(len(token_lists)), sizes)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, sizes
        )._filled()

    def respelled(self, replacements: pa.Array) -> "Tokens":
        """Map each entry of `distinct` to its replacement, dropping tokens that become empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Tokens(encoded.dictionary, codes, self.owners, self.sizes)._filled()

    def _filled(self) -> "Tokens":
        non_empty = self.codes != self.distinct.index("").as_py()
        sizes = np.bincount(self.owners[non_empty], minlength=len(self.sizes))
        return Tokens(
            self.distinct, self.codes[non_empty], self.owners[non_empty], sizes
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, values, len(self.sizes))


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def plain_words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase words, keeping only letters, combining marks and digits."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct)
    return words.respelled(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", ""))
