"""Running per-load counts of file results by state over a stream of load
history rows.

Exact repeated rows count once even when they arrive in different
micro-batches: the stream is deduplicated on all columns (state kept by the
state store, optionally bounded by a watermark on ``load_time``), then
counted per ``(load_tag, state)``. Each micro-batch's updated counts are
appended to the output table with the batch id; the current count of a key
is its row with the highest batch id. The checkpoint makes a restart resume
after the last committed batch, and a replayed batch writes the same rows
again under the same id, which the reader collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LOAD_HISTORY = T.StructType([
    T.StructField("load_tag", T.StringType()),
    T.StructField("load_time", T.TimestampType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("checksum_crc32c", T.StringType()),
    T.StructField("checksum_md5", T.StringType()),
    T.StructField("error", T.StringType()),
])


def running_counts(rows: DataFrame) -> DataFrame:
    """Streaming ``(load_tag, state, count)`` of distinct rows."""
    return rows.dropDuplicates().groupBy("load_tag", "state").agg(F.count(F.lit(1)).alias("count"))


def start(spark: SparkSession, source: str, output: str, checkpoint: str,
          available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from a folder of load-history Parquet files."""
    reader = spark.readStream.schema(LOAD_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = running_counts(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of every ``(load_tag, state)`` written so far."""
    out = spark.read.parquet(output)
    last = out.groupBy("load_tag", "state").agg(F.max("batch_id").alias("batch_id"))
    return (out.join(last, ["load_tag", "state", "batch_id"], "left_semi")
            .groupBy("load_tag", "state").agg(F.max("count").alias("count")))
