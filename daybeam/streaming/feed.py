"""Read landing directories as streams and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybeam.functions.times import ntz_literal, to_market_time
from daybeam.plans.run import Run
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.site import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A streaming source for Parquet files in `<landing>/<table>/`, with its trigger settings.

    Attributes:
        every: a trigger interval such as `1 minute`. If unset, a job processes the available
            files and stops, then resumes from its checkpoint on the next start.
        files_per_batch: the maximum files per micro-batch, limiting batch size during a backlog.
    """

    run: Run
    landing: str
    every: str | None = None
    files_per_batch: int = 1000

    def stream(self, table: str) -> DataFrame:
        """Read an input table's landing directory as a stream, using its declared schema."""
        return (
            self.run.site.spark.readStream.schema(SOURCE_SCHEMAS[table])
            .options(maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True)
            .parquet(f"{self.landing}/{table}/*")
        )

    def now(self) -> Column:
        """Return the current market time: the wall clock if `every` is set, else `run.as_of`."""
        if self.every is None:
            return ntz_literal(self.run.as_of)
        utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        return to_market_time(utc, F.lit(0), self.run.rules.market_offset)

    def folder(self, job: str) -> str:
        """Return the directory for the job's checkpoint and tables, which must be kept together."""
        return f"{self.run.site.store}/streams/{job}"

    def table(self, job: str, name: str) -> KeyedTable:
        """Return a keyed table maintained by `job`."""
        return self.run.site.keyed(name, self.folder(job))

    def start(
        self,
        job: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and a batch ID that is stable across replays.

        The batch ID includes the checkpoint's query ID. Epochs restart at 0 with a new checkpoint,
        and the new batches must not collide with those already committed to a shared table.
        """

        def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
            # This session is private to the stream. Let AQE coalesce small cached batches.
            spark = batch_df.sparkSession
            spark.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
            )
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(batch_df, f"{job}-{query_id[:8]}-{epoch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.folder(job)}/checkpoint")
            .trigger(**trigger)
            .start()
        )
