"""Helpers for small test corpora. All texts are synthetic, including deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybeam.llm.tables import SCHEMAS
from tests.builders import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "word",
    "word",
    "  two  spaces,\ttabs\r\nand a line \n",
    "no break space \x1c \x85 \x00",
    "ﬁne Ａ naïve 漢字 🙂🙂 é",
    "a▁marker ▁ ▁▁b " + " " * 40 + "end ",
    "<s> </s> <unk> <|endoftext|> #*$%&|<>",
    "x" * 5000,
]


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    """Generate random words of one to four syllables. Long repeated spans are very unlikely."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace randomly chosen words in the text with newly generated ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect a column's values, ordered by `sort_key`."""
    return [
        row[1]
        for row in sorted(df.select(sort_key, column).collect(), key=lambda row: row[0])
    ]


def write_corpus(output_dir: Path, **tables: Sequence) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()
