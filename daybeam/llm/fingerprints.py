"""FracMinHash text sketches (Irber et al., 2022), using only native Spark expressions.

A sketch is the sorted set of shingle hashes that fall in the lowest fraction of the hash range.
All texts use the same sampling rule, so a shingle is either always or never retained. The union of
sketches is therefore the sketch of the union, and texts of very different lengths can be compared.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.llm.columns import named, split_words


@dataclass(frozen=True)
class SketchParams:
    """Sampling parameters. Sketches can only be compared or merged if their parameters match."""

    words: int = 5
    """The shingle length in words."""
    one_in: int = 8
    """The scale factor: on average, one in this many distinct shingles is retained."""

    @property
    def threshold(self) -> int:
        """The largest signed 64-bit hash that is retained."""
        return -(2**63) + 2**64 // self.one_in - 1


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column | str, params: SketchParams = SketchParams()) -> Column:
    """Compute the sketch of the full text as a sorted array of longs.

    A text shorter than the shingle length counts as one shingle. Null and blank texts have an empty
    sketch, as do short texts when none of their shingles is sampled.
    """

    def hash_shingles(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - params.words, F.lit(0))
        hashes = F.transform(
            F.sequence(F.lit(0), last_start),
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(params.words))
            ),
        )
        return F.filter(
            hashes, lambda value: (value <= params.threshold) & (F.size(words) > 0)
        )

    return F.sort_array(F.array_distinct(_bind_once(split_words(text), hash_shingles)))


def downsample_sketch(sketch: Column, params: SketchParams) -> Column:
    """Downsample a sketch to the lower sampling rate given by `params`."""
    return F.filter(sketch, lambda value: value <= params.threshold)


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.sort_array(F.array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of `part`'s shingles that are in `whole`; null if `part` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Identical sketches score 1, even when both are empty.

    Unrelated texts can both have an empty sketch; use `compare_texts` to distinguish them.
    """
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def compare_texts(
    metric: Callable[[Column, Column], Column],
    texts: tuple[Column, Column],
    sketches: tuple[Column, Column],
    params: SketchParams = SketchParams(),
) -> Column:
    """Compute the `resemblance` or `containment` of two texts from sketches built with `params`.

    An empty sketch carries no information, so such pairs fall back to comparing all their shingles.
    """
    full_sketches = F.array(
        *(fingerprint(text, SketchParams(params.words, one_in=1)) for text in texts)
    )
    exact_score = _bind_once(full_sketches, lambda pair: metric(pair[0], pair[1]))
    return F.when(F.least(*map(F.size, sketches)) > 0, metric(*sketches)).otherwise(
        exact_score
    )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def with_fingerprints(
    docs: DataFrame,
    params: SketchParams = SketchParams(),
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add each row's `fingerprint` as `output_col`, replacing any existing column of that name.

    No shuffle is needed and no rows are dropped: duplicate rows get identical sketches, and empty
    input stays empty.
    """
    return docs.withColumn(output_col, fingerprint(text_col, params))


def merge_sketches_by_group(
    sketches: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
) -> DataFrame:
    """Merge sketches by group, returning one row per group and `hash`. Null is a valid group key.

    A merged sketch grows with the size of its group, so it is never collected into a single array.
    """
    return sketches.select(
        *map(named, group_cols), F.explode(named(sketch_col)).alias("hash")
    ).distinct()
