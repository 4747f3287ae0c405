"""Calling the weather service once per location and landing the responses."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RAW_SCHEMA = "location_id bigint, status_code int, body string, ingested_at timestamp"


def _caller(fetch: Callable[[float, float], tuple[int, str | None]]):
    def call(batches):
        for pdf in batches:
            codes, bodies, times = [], [], []
            for lat, lon in zip(pdf["latitude"], pdf["longitude"]):
                try:
                    code, body = fetch(float(lat), float(lon))
                except Exception as exc:
                    code, body = 599, f'{{"error": true, "reason": "{type(exc).__name__}"}}'
                codes.append(int(code))
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({"location_id": pdf["location_id"], "status_code": codes,
                                "body": bodies, "ingested_at": times})
    return call


def fetch_responses(locations: DataFrame,
                    fetch: Callable[[float, float], tuple[int, str | None]],
                    only_active: bool = False, parallelism: int | None = None) -> DataFrame:
    """One landed response per location: ``fetch(latitude, longitude) -> (status, body)``.

    ``fetch`` runs on the executors, one call per location row; the
    locations are spread over ``parallelism`` tasks (default: the cluster's
    default parallelism) so that calls run side by side. ``only_active`` leaves
    out locations that are switched off. A call that raises
    lands as status 599 so that the feed's status filter rejects it.
    ``response_id`` is a hash of the location and landing time.
    """
    if only_active:
        locations = locations.where(F.col("active"))
    tasks = parallelism or locations.sparkSession.sparkContext.defaultParallelism
    raw = (locations.select("location_id", "latitude", "longitude")
           .repartition(tasks, "location_id")
           .mapInPandas(_caller(fetch), _RAW_SCHEMA))
    return raw.select(F.xxhash64("location_id", "ingested_at").alias("response_id"),
                      "location_id", "status_code", "body", "ingested_at")


def land_responses(spark: SparkSession, responses: DataFrame, landing_path: str) -> DataFrame:
    """Append fetched responses to the landing table and read them back.

    Landing before any reuse matters: a retried task would call the service
    again, and every later step must see the responses that were stored.
    """
    responses.write.mode("append").parquet(landing_path)
    return spark.read.parquet(landing_path)
