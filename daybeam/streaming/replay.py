"""Replay stored tables through a streaming job for backfills or testing."""

import uuid
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybeam.session import map_concurrently
from daybeam.sources.folders import move_folder
from daybeam.streaming.feed import Feed


def replay(
    feed: Feed,
    tables: Sequence[str],
    start_query: Callable[[Feed], StreamingQuery],
    num_buckets: int = 3,
) -> None:
    """Copy the site's `tables` to the landing directory in buckets, running the job after each.

    Rows are bucketed by hash, so they arrive out of order and an hour is split across buckets. The
    job stops after each bucket and restarts from its checkpoint.
    """
    if feed.every is not None:
        raise ValueError("a replay needs a job that ends when it has caught up")
    spark = feed.run.site.spark
    replay_id = f"replay-{uuid.uuid4().hex}"
    source_dfs = {table: feed.run.site.source(table).read() for table in tables}

    def stage_split(split: tuple[str, int]) -> str:
        table, bucket = split
        staging_dir = f"{feed.landing}/{replay_id}/{table}-{bucket}"
        bucket_col = F.pmod(F.xxhash64(*source_dfs[table].columns), F.lit(num_buckets))
        source_dfs[table].filter(bucket_col == bucket).write.parquet(staging_dir)
        return staging_dir

    splits = list(product(tables, range(num_buckets)))
    staging_dirs = dict(
        zip(
            splits,
            map_concurrently(spark, stage_split, splits, len(splits)),
            strict=True,
        )
    )
    for bucket in range(num_buckets):
        for table in tables:
            move_folder(
                spark,
                staging_dirs[table, bucket],
                f"{feed.landing}/{table}/{replay_id}-{bucket}",
            )
        start_query(feed).awaitTermination()
