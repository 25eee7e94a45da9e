"""Streaming sources: landing folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first:
    all new files in one micro-batch, or at most ``files_per_trigger``."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(writer, checkpoint: str):
    """Start ``writer`` with a checkpoint, process everything that has
    landed, and stop.  Rerunning with the same checkpoint resumes after the
    last completed micro-batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
