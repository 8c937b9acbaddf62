"""Stream sources and the micro-batch runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folioscope.sources.schemas import BY_NAME
from folioscope.sources.tables import is_folder


def file_stream(spark: SparkSession, source_dir: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of table ``name`` arriving in ``source_dir``, as a stream.

    ``glob`` names one table of a folder holding several: the files of the
    folder of that name, or else the files that match it. Files are taken
    oldest first, and however old they are when they arrive.
    """
    if glob and is_folder(spark, f"{source_dir.rstrip('/')}/{glob}"):
        source_dir, glob = f"{source_dir.rstrip('/')}/{glob}", None
    reader = (spark.readStream.schema(BY_NAME[name]).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", processing_time: str | None = None,
        partitions: int | None = None):
    """Run ``on_batch`` over every micro-batch of ``stream``.

    Without ``processing_time`` the query processes what is available and
    stops (an incremental run); with it, the query keeps running and the
    handle is returned.

    ``partitions`` sets the shuffle (and state store) partitions of a new
    query; by default the number set for the session, or one per core of the
    cluster where none is set. A query restarted from its checkpoint keeps the
    number it started with.
    """
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.conf.getAll.get(key) or spark.sparkContext.defaultParallelism))
    try:
        writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
                  .option("checkpointLocation", checkpoint))
        if processing_time:
            return writer.trigger(processingTime=processing_time).start()
        query = writer.trigger(availableNow=True).start()
    finally:
        # The query runs on its own copy of the session settings.
        spark.conf.set(key, previous)
    query.awaitTermination()
    return query


def cached(on_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Cache a raw micro-batch that the handler reads more than once.

    Aggregated (stateful) micro-batches are written by one action each and
    are not cached.
    """
    def wrapped(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            on_batch(df, batch_id)
        finally:
            df.unpersist()
    return wrapped
