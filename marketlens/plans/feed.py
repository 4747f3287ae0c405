"""Weather-feed jobs over landed responses (``feed_responses``, ``feed_locations``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import feed
from marketlens.session import run_dir
from marketlens.sources import feed as feed_source
from marketlens.sources.exports import is_path_not_found, read_table, table_path
from marketlens.sources.store import (append_table, read_stored, replace_tables, stored_path,
                                      table_exists)
from marketlens.streaming import feed as streams

FEED_TABLE = "weather_data"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def feed_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with HTTP status 200."""
    return feed.feed_accept(_responses(spark, data_dir))


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted responses as feed rows, payload kept verbatim."""
    return feed.feed_flatten(_responses(spark, data_dir))


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows without the payload."""
    return feed.feed_log(_responses(spark, data_dir))


def feed_recent(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested feed rows."""
    return feed.feed_recent(_responses(spark, data_dir), n)


def feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest accepted values and payload per location."""
    return feed.feed_latest(_responses(spark, data_dir))


def feed_health_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known location: responses accepted, rejected, unreadable or without temperature."""
    return feed.feed_health_by_location(_responses(spark, data_dir),
                                        read_table(spark, data_dir, "feed_locations"))


def feed_gaps_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: accepted measurements, landing span, longest gap and empty days."""
    return feed.feed_gaps_by_location(_responses(spark, data_dir),
                                      read_table(spark, data_dir, "feed_locations"))


def hourly_forecast(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly forecasts from the kept payloads, written as the stored table ``hourly_forecast``."""
    store_dir = store_dir or run_dir(spark, "store")
    replace_tables({"hourly_forecast": feed.hourly_forecast(_responses(spark, data_dir))}, store_dir)
    return read_stored(spark, store_dir, "hourly_forecast")


def append_feed(spark: SparkSession, data_dir: str, store_dir: str,
                partition_by_day: bool = False) -> DataFrame:
    """Append the flattened accepted responses to the feed table (created on first use).

    ``partition_by_day`` stores the table in folders by landing day; the
    returned rows keep the feed columns either way.
    """
    rows = feed.feed_flatten(_responses(spark, data_dir))
    if partition_by_day:
        append_table(streams.with_ingest_date(rows), store_dir, FEED_TABLE, [streams.INGEST_DATE])
    else:
        append_table(rows, store_dir, FEED_TABLE)
    return read_stored(spark, store_dir, FEED_TABLE).select(*feed.FEED_COLUMNS)


def _stream_paths(spark: SparkSession, store_dir: str | None, table: str) -> tuple[str, str]:
    store = store_dir or run_dir(spark, "store")
    return stored_path(store, table), stored_path(store, f"_checkpoints/{table}")


def _landed(spark: SparkSession, data_dir: str) -> str:
    """The path of the landed responses; fails when there are none to stream."""
    _responses(spark, data_dir)
    return table_path(data_dir, "feed_responses")


def _streamed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A stream's table, which stays empty until a response is accepted."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if not is_path_not_found(error):
            raise
        return spark.createDataFrame([], schema)


def feed_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into the append-only feed table; return the table."""
    table, checkpoint = _stream_paths(spark, store_dir, FEED_TABLE)
    streams.wait(streams.start_feed_stream(
        spark, _landed(spark, data_dir), table, checkpoint))
    return _streamed(spark, table, streams.FEED_SCHEMA)


def feed_unique_stream(spark: SparkSession, data_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into a feed table holding each response once."""
    table, checkpoint = _stream_paths(spark, store_dir, f"{FEED_TABLE}_unique")
    streams.wait(streams.start_feed_unique_stream(
        spark, _landed(spark, data_dir), table, checkpoint))
    return _streamed(spark, table, streams.FEED_SCHEMA)


def feed_latest_stream(spark: SparkSession, data_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into the per-location latest-measurement table."""
    table, checkpoint = _stream_paths(spark, store_dir, "weather_latest")
    streams.wait(streams.start_feed_latest_stream(
        spark, _landed(spark, data_dir), table, checkpoint))
    return _streamed(spark, table, streams.LATEST_SCHEMA)


def feed_daily_stream(spark: SparkSession, data_dir: str,
                      store_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into daily weather per location."""
    store_dir = store_dir or run_dir(spark, "store")
    streams.wait(streams.start_feed_daily_stream(
        spark, _landed(spark, data_dir), store_dir,
        stored_path(store_dir, f"_checkpoints/{streams.DAILY}")))
    if not table_exists(spark, store_dir, streams.DAILY):
        return spark.createDataFrame([], streams.DAILY_SCHEMA)
    return read_stored(spark, store_dir, streams.DAILY)


def feed_fetch(spark: SparkSession, data_dir: str,
               fetch: Callable[[float, float], tuple[int, str | None]],
               landing_path: str | None = None) -> DataFrame:
    """Call ``fetch`` once per location and land the responses."""
    locations = read_table(spark, data_dir, "feed_locations")
    landing = landing_path or stored_path(run_dir(spark, "landing"), "feed_responses")
    return feed_source.land_responses(spark, feed_source.fetch_responses(locations, fetch),
                                      landing)
