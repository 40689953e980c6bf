"""Read inboxes, publish batches exactly once, and start streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wavetally.errors import ValidationError
from wavetally.session import apply_job_defaults
from wavetally.sources.files import FileSystem
from wavetally.sources.releases import Draft, find_release

# Limits the batch size, so that a large backlog is processed in resumable steps.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Spark silently skips files this much older than the newest one it has read. The default is one week.
_MAX_FILE_AGE = "36500d"

# Applies a batch to a draft initialized with the previous batch's tables.
BatchUpdate = Callable[[DataFrame, Draft], None]


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files of any age from ``folder`` recursively, creating the folder if needed."""
    FileSystem(spark, folder).make_folder(folder)
    return build_file_reader(spark, schema, max_bytes).parquet(
        folder, recursiveFileLookup=True
    )


def build_file_reader(
    spark: SparkSession, schema: StructType, max_bytes: int
) -> DataStreamReader:
    """Build a reader that reads each file once, in batches of at most ``max_bytes`` or a single larger file."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )


def get_checkpoint_folder(folder: str) -> str:
    """Return the checkpoint location, inside the output folder so that progress and state move with the tables."""
    return f"{folder}/_checkpoint"


def publish_batches(
    stream: DataFrame, folder: str, process_batch: BatchUpdate
) -> DataStreamWriter:
    """Publish one release per micro-batch of a stream.

    Each release records its batch id. When Spark retries a batch after a restart, it is reapplied only
    if it was not yet published, and then to the same previous release as on the first attempt.
    """
    apply_job_defaults(stream.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous_release = find_release(batch.sparkSession, folder, settle=True)
        last_batch_id = previous_release.notes["batch_id"] if previous_release else -1
        if last_batch_id not in (batch_id - 1, batch_id):
            raise ValidationError(
                f"The tables in {folder} are out of step with the stream's checkpoint"
            )
        if last_batch_id == batch_id:
            # Already published, but the state store only advances if the batch is evaluated.
            batch.write.save(format="noop", mode="overwrite")
            return
        draft = Draft(batch.sparkSession, folder)
        if previous_release:
            draft.keep(previous_release, previous_release.tables)
        process_batch(batch, draft)
        draft.publish(batch_id=batch_id)

    return stream.writeStream.foreachBatch(publish).option(
        "checkpointLocation", get_checkpoint_folder(folder)
    )


def start(
    writer: DataStreamWriter, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a job. It stops after processing the available data unless ``trigger_interval`` is set."""
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
