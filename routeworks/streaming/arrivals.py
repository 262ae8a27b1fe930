"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routeworks.sources.schemas import SCHEMAS

# Split a large backlog into separately committed micro-batches so that a failure does not lose all progress.
FILES_PER_BATCH = 10_000

# CDC sequence column. The change with the highest value is the row's current state.
CHANGE_NUMBER = "change_no"


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in a folder, or those matching a glob, with a table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_change_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table's CDC records: full rows with a `CHANGE_NUMBER`. Deletes arrive as rows with a deletion flag."""
    reader = spark.readStream.schema(f"{SCHEMAS[table]}, {CHANGE_NUMBER} bigint")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "update",
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`. Stream-stream joins need `output_mode` 'append'.

    With a trigger `interval` such as '1 minute', run until stopped. Otherwise, process all available data and return.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
