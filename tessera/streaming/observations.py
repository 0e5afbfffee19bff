"""Keeping the clean readings table current from a stream of deliveries.

Deliveries arrive as Parquet files in a landing folder, in any order and at any
delay. Two streaming queries read them:

* the upsert query validates rows exactly as the batch load does. Each
  micro-batch is reduced to the winning delivery of every reading key it holds
  (latest ``loaded_at``, then larger value) and written to a ``batch_id=<n>``
  partition of the change table, overwriting that partition, so a batch that is
  replayed after a failure writes the same files again;
* the quarantine query appends every rejected row with its reason to a file
  sink (exactly-once through the sink's own log).

No state is kept between batches, so late rows of any age are applied and
nothing grows with the number of readings but the change table itself.

The current table is the change table reduced per key with the same rule,
which is independent of batch boundaries, arrival order and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import work_dir
from tessera.sources.observations import RAW_SCHEMA, READING_KEY, rejection_reason


def _source(spark: SparkSession, source_dir: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source_dir)


def start_observation_upsert(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Starts the upsert and quarantine queries; returns both handles.

    With ``available_now`` the queries process everything present and stop
    (a scheduled incremental run); otherwise they keep running.
    """
    raw = _source(spark, source_dir, file_glob, max_files_per_trigger)
    tagged = raw.withColumn("reason", rejection_reason(raw))
    accepted = tagged.filter(F.col("reason").isNull()).withColumn(
        "obs_date", F.to_date("obs_date", "yyyyMMdd")
    )
    changes_path = f"{table_dir.rstrip('/')}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        winners = batch.groupBy(*READING_KEY).agg(F.max(F.struct("loaded_at", "value")).alias("w"))
        out = winners.select(*READING_KEY, F.col("w.loaded_at").alias("loaded_at"), F.col("w.value").alias("value"))
        out.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    def trig(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")

    upsert = trig(
        accepted.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/upsert")
        .foreachBatch(write_changes)
    ).start()
    quarantine = trig(
        tagged.filter(F.col("reason").isNotNull())
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{table_dir.rstrip('/')}/rejected")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/rejected")
    ).start()
    return [upsert, quarantine]


def current_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current clean table: one row per reading key from the change table."""
    changes = spark.read.parquet(f"{table_dir.rstrip('/')}/changes")
    best = changes.groupBy(*READING_KEY).agg(F.max(F.struct("loaded_at", "value")).alias("w"))
    return best.select(
        *READING_KEY, F.col("w.value").cast("int").alias("tenths"), F.col("w.loaded_at").alias("loaded_at")
    )


def run_observation_upsert(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Runs both queries over everything available, waits, and returns the current table."""
    for q in start_observation_upsert(
        spark, source_dir, table_dir, checkpoint_dir, file_glob, max_files_per_trigger, available_now=True
    ):
        q.awaitTermination()
    return current_readings(spark, table_dir)


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ``observations`` table of ``data_dir`` into a fresh readings table.

    Table and checkpoints go to a new folder under the session's checkpoint
    folder; the result is the current table after the whole input is consumed.
    """
    base = work_dir(spark, "observation-upsert")
    # a stream reads folders: a table of part files is one, a single file is picked out of its folder
    table = f"{data_dir.rstrip('/')}/observations.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    source, name = (table, None) if store.getFileStatus(path).isDirectory() else (data_dir, "observations.parquet")
    return run_observation_upsert(spark, source, f"{base}/table", f"{base}/checkpoints", file_glob=name)
