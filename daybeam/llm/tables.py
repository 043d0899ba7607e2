"""Schemas and a reader for the text corpus tables, and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from daybeam.schemas import INT, LONG, STRING, build_schema
from daybeam.sources.absence import is_absent, with_sentinel_defaults

SCHEMAS = {
    "documents": build_schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": build_schema(doc_id=LONG, toxic=INT),
    "pages": build_schema(page_id=LONG, url=STRING, html=STRING),
    "conversations": build_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of `<data_dir>/<name>.parquet`.

    A job fails if it uses a column that is missing from a file. The check runs during the scan,
    because long texts have no Parquet statistics and an upfront check would have to read them all.
    """
    path = f"{data_dir}/{name}.parquet"

    def require_column(field: StructField) -> Column:
        error = F.raise_error(F.lit(f"a file of {path} lacks the column {field.name}"))
        return (
            F.when(is_absent(field), error)
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    raw_df = spark.read.schema(with_sentinel_defaults(SCHEMAS[name])).parquet(path)
    return raw_df.select(*map(require_column, SCHEMAS[name]))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    Only the driver reads the file; the operators distribute its contents to the executors.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
