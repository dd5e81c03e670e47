"""Starting, finishing and draining streaming queries; file streams over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with a declared schema.

    When the folder is the output of a file sink, its commit log is used, so only committed
    files are read, each exactly once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def table_stream(spark: SparkSession, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream: its folder of files, or a single-file table through its folder.

    New files landing in the folder later are picked up by the next micro-batch.
    """
    if is_directory(spark, table):
        return file_stream(spark, table, schema, max_files_per_trigger)
    parent, name = table.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(parent)


def run_available(writer: DataStreamWriter, timeout_s: float | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows), then stop.

    Stateful operators get ``state_partitions`` partitions (default: the cluster's default
    parallelism, one per core) and keep their state in RocksDB, on disk instead of the executors'
    heap; both are fixed in the checkpoint when a query first starts.
    """
    spark = SparkSession.getActiveSession()
    settings = {"spark.sql.shuffle.partitions": str(int(state_partitions or spark.sparkContext.defaultParallelism)),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def heartbeat_schema() -> T.StructType:
    return T.StructType([T.StructField("event_time", T.TimestampType())])


def heartbeat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of heartbeat rows (event_time only) from a folder owned by the job."""
    spark.createDataFrame([], heartbeat_schema()).write.mode("append").parquet(folder)
    return spark.readStream.schema(heartbeat_schema()).parquet(folder)


def write_heartbeat(spark: SparkSession, folder: str, event_time) -> None:
    """Append one heartbeat row; the next micro-batch moves the watermark past ``event_time``."""
    spark.createDataFrame([(event_time,)], heartbeat_schema()).coalesce(1) \
        .write.mode("append").parquet(folder)
