"""Streaming jobs that ingest weather data, maintain the latest forecasts and score them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybeam.models.ensemble import Ensemble, score
from daybeam.operators.datasets import describe_hours, select_features
from daybeam.operators.responses import get_valid_responses, build_weather_rows
from daybeam.operators.series import collect_distinct_dates
from daybeam.plans.ingest import ingest_weather
from daybeam.plans.merges import upsert_latest
from daybeam.schemas import DIGESTS, FEATURES, RESPONSES, STATION_HOUR_KEYS
from daybeam.session import cached
from daybeam.sources.batch_table import BatchTable
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.scans import repartition_small_scan
from daybeam.streaming.feed import Feed


def start_ingest(feed: Feed) -> StreamingQuery:
    """Start a query that appends deduplicated responses to history and quarantines invalid ones.

    A table stores a digest of every response, and each micro-batch looks up only its own load
    dates. Digests are written last, so a replayed batch treats the same responses as new.
    """
    run = feed.run
    digests_path = f"{feed.folder('ingest')}/digests"
    digest_table = BatchTable(
        run.site.spark, digests_path, DIGESTS, ("loadtime",), gather=True
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct("gtp", "status", F.sha2("body", 256))), 256)
    )

    def process_batch(responses_df: DataFrame, batch_id: str) -> None:
        if digest_table.has(batch_id):
            return
        if len(digest_table.labels()) >= KeyedTable.max_batches:
            digest_table.rewrite(BatchTable.read, f"before-{batch_id}")
        # Unlike streaming deduplication, batch deduplication drops duplicates before the shuffle.
        deduped_df = responses_df.withColumn("digest", digest).dropDuplicates(
            DIGESTS.names
        )
        existing_df = digest_table.stored_rows(
            on=collect_distinct_dates(responses_df, "loadtime")
        )
        with cached(deduped_df.join(existing_df, DIGESTS.names, "left_anti")) as new_df:
            ingest_weather(
                run.site, new_df.select(*RESPONSES.names), batch_id, run.rules
            )
            digest_table.append(new_df, batch_id)

    return feed.start("ingest", feed.stream("weather_responses"), process_batch)


def get_latest_weather_table(feed: Feed) -> KeyedTable:
    """Return the table maintained by `start_latest_weather`."""
    return feed.table("latest_weather", "latest_weather")


def start_latest_weather(feed: Feed) -> StreamingQuery:
    """Start a query that upserts the latest forecast per station-hour from out-of-order history."""
    table = get_latest_weather_table(feed)
    return feed.start(
        "latest_weather",
        feed.stream("weather_history").filter(
            feed.run.lookback("loadtime").condition()
        ),
        lambda weather_df, batch_id: upsert_latest(
            table, weather_df, batch_id, "loadtime"
        ),
    )


def get_predictions_table(feed: Feed) -> KeyedTable:
    """Return the table maintained by `start_scoring`: latest weather and its raw `prediction`."""
    return feed.table("scoring", "live_predictions")


def start_scoring(feed: Feed, ensemble: Ensemble) -> StreamingQuery:
    """Start a query that uses a fitted ensemble to rescore hours that receive newer weather."""
    run, table = feed.run, get_predictions_table(feed)

    def predict(df: DataFrame) -> DataFrame:
        passthrough_cols = (
            col for col in df.columns if col not in (*STATION_HOUR_KEYS, *FEATURES)
        )
        hourly_df = describe_hours(df, run.stations(), run.rules)
        return score(ensemble, select_features(hourly_df, *passthrough_cols))

    def process_batch(responses_df: DataFrame, batch_id: str) -> None:
        weather_df = build_weather_rows(
            get_valid_responses(repartition_small_scan(responses_df)), run.rules
        )
        upsert_latest(table, weather_df, batch_id, "loadtime", complete=predict)

    return feed.start("scoring", feed.stream("weather_responses"), process_batch)
