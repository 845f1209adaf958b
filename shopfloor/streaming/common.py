"""Shared pieces of the streaming jobs: sources and idempotent sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a
    glob that matches exactly that file. The path may lie in any store that Spark reads."""
    context = SparkSession.active().sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(context._jsc.hadoopConfiguration())
    if not store.exists(place) or store.getFileStatus(place).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def batch_sink(out_dir: str):
    """foreachBatch writer: each micro-batch replaces its own ``batch_id=N`` folder, so a
    batch replayed after a restart rewrites the same rows instead of adding more. Within it,
    rows may be laid out in folders ``by`` columns."""
    def write(batch: DataFrame, batch_id: int, *by: str) -> None:
        batch.write.mode("overwrite").partitionBy(*by).parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All rows a sink has written (empty with ``schema`` when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
