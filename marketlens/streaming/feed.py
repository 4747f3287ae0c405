"""Incremental feed loading with Structured Streaming.

Landed responses are read as a file stream with a fixed schema. Each query
keeps its progress in a checkpoint folder, so a restart resumes where the
last committed batch ended: no landed row is lost or applied twice, and a
rerun with no new files adds nothing. ``available_now`` processes whatever
has landed and stops, which suits a daily schedule; without it the query
keeps running on a processing-time trigger.

A file sink owns its folder: readers follow the sink's metadata log, so
never write other files into a stream's table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.feed import (daily_readings, daily_weather, feed_accept,
                                       feed_flatten, payload_fields)
from marketlens.schemas import FEED_RESPONSE_SCHEMA
from marketlens.sources.store import read_stored, replace_tables, stored_path, table_exists

FEED_SCHEMA = ("response_id bigint, location_id bigint, latitude double, longitude double, "
               "temperature_2m double, wind_speed_10m double, ingested_at timestamp, "
               "raw_json string")


def landed_responses(spark: SparkSession, source_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses, a Parquet file or folder, as a stream with a fixed schema."""
    reader = spark.readStream.schema(FEED_RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{source_path[:-1]}[{source_path[-1]}]")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def start_feed_stream(spark: SparkSession, source_path: str, table_path: str,
                      checkpoint_path: str, available_now: bool = True,
                      interval: str = "1 minute",
                      max_files_per_trigger: int | None = None,
                      partition_by_day: bool = False) -> StreamingQuery:
    """Append flattened 200 responses to the feed table. Never deduplicates.

    ``partition_by_day`` lays the table out by landing day (``ingest_date``)
    so that readers of a date range touch only those folders.
    """
    rows = feed_flatten(landed_responses(spark, source_path, max_files_per_trigger))
    writer = (with_ingest_date(rows) if partition_by_day else rows).writeStream
    writer = (writer.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if partition_by_day:
        writer = writer.partitionBy(INGEST_DATE)
    return _trigger(writer, available_now, interval).start(table_path)


INGEST_DATE = "ingest_date"


def with_ingest_date(rows: DataFrame) -> DataFrame:
    """Add the landing day (UTC date of ``ingested_at``) used to partition the feed."""
    days = F.floor(F.unix_seconds("ingested_at") / 86400).cast("int")
    return rows.withColumn(INGEST_DATE, F.date_from_unix_date(days))


def start_feed_unique_stream(spark: SparkSession, source_path: str, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str = "1 minute", watermark: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append flattened 200 responses, each ``response_id`` once, across restarts.

    Without ``watermark`` every seen id stays in the state store (RocksDB in
    sessions built by ``marketlens.session``), which is exact. A watermark
    such as ``"7 days"`` bounds the state, but then a response landing later
    than that behind the newest one is dropped as late: use it only when the
    landing delay is known to be shorter.
    """
    rows = feed_flatten(landed_responses(spark, source_path, max_files_per_trigger))
    if watermark:
        rows = rows.withWatermark("ingested_at", watermark).dropDuplicates(
            ["response_id", "ingested_at"])
    else:
        rows = rows.dropDuplicates(["response_id"])
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start(table_path)


LATEST_SCHEMA = ("location_id bigint, response_id bigint, temperature_2m double, "
                 "wind_speed_10m double, ingested_at timestamp")
LATEST_COLUMNS = [column.split()[0] for column in LATEST_SCHEMA.split(", ")]


def start_feed_latest_stream(spark: SparkSession, source_path: str, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each location's newest accepted measurement in a table.

    A streaming aggregate holds, per location, the greatest
    ``(ingested_at, response_id)`` with its measurements, so a late response
    replaces the kept one only when it landed later. Each batch rewrites the
    per-location table whole from the aggregate's complete output, which
    makes a replayed batch harmless.
    """
    accepted = feed_accept(landed_responses(spark, source_path, max_files_per_trigger))
    fields = payload_fields(F.col("body"))
    newest = (accepted
              .select("location_id", F.struct(
                  "ingested_at", "response_id",
                  fields["temperature_2m"].alias("temperature_2m"),
                  fields["wind_speed_10m"].alias("wind_speed_10m")).alias("r"))
              .groupBy("location_id").agg(F.max("r").alias("r")))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        (batch.select("location_id", "r.response_id", "r.temperature_2m",
                      "r.wind_speed_10m", "r.ingested_at")
         .write.mode("overwrite").parquet(table_path))

    writer = (newest.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start()


READINGS, DAILY = "weather_readings", "weather_daily"
READING_SCHEMA = ("response_id bigint, location_id bigint, temperature double, wind double, "
                  "day date, batch bigint, month string")
DAILY_SCHEMA = ("location_id bigint, day date, readings bigint, mean_temperature double, "
                "min_temperature double, max_temperature double, max_wind_speed double")


def start_feed_daily_stream(spark: SparkSession, source_path: str, store_dir: str,
                            checkpoint_path: str, available_now: bool = True,
                            interval: str = "1 minute",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep daily weather per location in the stored table ``weather_daily``.

    Each batch adds its readings to a log that is laid out by month. Then the days that
    it touches, and no others, are computed again from the log, where every response
    counts once. So a response may land any time late or twice, and no state has to
    be kept for it. A batch that is replayed after a restart replaces its own part of
    the log. The checkpoint belongs to the store: use a new one only for a new store.
    """
    landed = landed_responses(spark, source_path, max_files_per_trigger)
    log = stored_path(store_dir, READINGS)

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        own = f"{log}/batch={number}"
        # Few files per month, and still several tasks for one with very many readings.
        (daily_readings(batch).withColumn("month", F.date_format("day", "yyyy-MM"))
         .hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(own))
        readings = session.read.schema(READING_SCHEMA).parquet(log)
        days = readings.where(F.col("batch") == number).select("month", "day").distinct()
        fresh = daily_weather(readings.join(days, ["month", "day"], "left_semi"))
        if table_exists(session, store_dir, DAILY):
            fresh = fresh.union(read_stored(session, store_dir, DAILY)
                                .join(days, "day", "left_anti").select(*fresh.columns))
        replace_tables({DAILY: fresh}, store_dir)

    writer = (landed.writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start()


def wait(query: StreamingQuery) -> None:
    """Block until an ``available_now`` query has caught up; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
