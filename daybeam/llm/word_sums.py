"""Sums over the words of each text, of values from a table that is too large to broadcast."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from daybeam.llm.blocks import MetricsFn, Tokens, to_list_array, with_batch_metrics
from daybeam.llm.columns import hex_digest, named, sanitize_text
from daybeam.llm.groups import hint_text_join
from daybeam.operators.joins import hint_shuffle_join
from daybeam.schemas import LONG, build_schema
from daybeam.session import materialized


def _text_digest(text: str) -> Column:
    return F.unhex(hex_digest(sanitize_text(text))).alias("digest")


def word_counts_type(word: DataType) -> ArrayType:
    """The type of `word_uses` for keys of this type."""
    return ArrayType(build_schema(word=word, uses=LONG))


def count_words_per_text(words: Tokens, keys: pa.Array) -> pa.ListArray:
    """Per text each `word`, as its entry in `keys`, and its `uses`. A null key omits the word."""
    wanted = keys.is_valid().to_numpy(zero_copy_only=False)[words.codes]
    pairs, uses = np.unique_counts(words.owners[wanted] << 32 | words.codes[wanted])
    text, word = np.divmod(pairs, 2**32)
    found = pa.StructArray.from_arrays(
        [keys.take(word), pa.array(uses)], ["word", "uses"]
    )
    return to_list_array(found, np.bincount(text, minlength=len(words.sizes)))


def compute_text_metrics(
    docs: DataFrame, text: str, schema: StructType, measure: MetricsFn
) -> DataFrame:
    """Store for each distinct text its `digest`, a `number` and the columns of `schema`."""
    texts = docs.select(_text_digest(text), sanitize_text(text).alias("text"))
    measured = with_batch_metrics(texts, F.col("text"), schema, measure).drop("text")
    distinct = measured.dropDuplicates(["digest"])
    return materialized(distinct.withColumn("number", F.monotonically_increasing_id()))


def with_word_sums(texts: DataFrame, values: DataFrame) -> DataFrame:
    """Replace the `words` of measured `texts` by the sum of each column of `values` over them.

    `values` has one row per `word`; a word that it lacks adds nothing.
    """
    names = [name for name in values.columns if name != "word"]
    sums = (
        texts.select("number", F.inline("words"))
        .join(hint_shuffle_join(values), "word")
        .groupBy("number")
        .agg(*(F.sum(F.col("uses") * F.col(name)).alias(name) for name in names))
    )
    summed = texts.drop("words").join(hint_shuffle_join(sums), "number", "left")
    return summed.fillna(0.0, names).drop("number")


def join_text_metrics(docs: DataFrame, text: str, figures: DataFrame) -> DataFrame:
    """Add the columns that `figures` has for each text's `digest`, replacing any of their names."""
    names = [name for name in figures.columns if name != "digest"]
    others = [named(name) for name in docs.columns if name.lower() not in names]
    known = materialized(figures.withColumnRenamed("digest", "_text_digest"))
    rows = docs.select(*others, _text_digest(text).alias("_text_digest"))
    return rows.join(hint_text_join(known), "_text_digest", "left").select(
        *others, *names
    )
