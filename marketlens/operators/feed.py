"""Weather-feed operators over landed responses.

A landed response is ``(response_id, location_id, status_code, body,
ingested_at)``. Only HTTP 200 responses enter the feed. The body is read as
JSON once per row; a body that is not valid JSON, a null ``current`` object
or a missing key gives null fields rather than an error, so one bad payload
never stops a load. The body itself is kept verbatim for replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.json import json_document
from marketlens.functions.timestamps import wall_seconds
from marketlens.functions.verdicts import NUMBER_TYPES
from marketlens.operators.metrics import ranked

FEED_COLUMNS = ["response_id", "location_id", "latitude", "longitude", "temperature_2m",
                "wind_speed_10m", "ingested_at", "raw_json"]


def feed_accept(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200; the body is not inspected."""
    return responses.where(F.col("status_code") == 200)


def payload_fields(body: Column) -> dict[str, Column]:
    """Latitude, longitude and the current temperature and wind speed of a body."""
    doc = json_document(body)
    return {
        "latitude": F.try_variant_get(doc, "$.latitude", "double"),
        "longitude": F.try_variant_get(doc, "$.longitude", "double"),
        "temperature_2m": F.try_variant_get(doc, "$.current.temperature_2m", "double"),
        "wind_speed_10m": F.try_variant_get(doc, "$.current.wind_speed_10m", "double"),
    }


def flatten_accepted(accepted: DataFrame) -> DataFrame:
    """Feed-table rows from already accepted responses."""
    fields = payload_fields(F.col("body"))
    measured = [fields[k].alias(k) for k in
                ("latitude", "longitude", "temperature_2m", "wind_speed_10m")]
    return accepted.select("response_id", "location_id", *measured,
                           "ingested_at", F.col("body").alias("raw_json"))


def feed_flatten(responses: DataFrame) -> DataFrame:
    """Accepted responses as feed rows, payload kept in ``raw_json``."""
    return flatten_accepted(feed_accept(responses))


def feed_log(responses: DataFrame) -> DataFrame:
    """The feed rows without the payload."""
    return feed_flatten(responses).drop("raw_json")


def feed_recent(responses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested feed rows, newest first.

    The top-``n`` is chosen on the landed rows and only those bodies are
    parsed.
    """
    order = [F.col("ingested_at").desc(), F.col("response_id").desc()]
    newest = feed_accept(responses).orderBy(*order).limit(n)
    return ranked(flatten_accepted(newest), order)


def feed_latest(responses: DataFrame) -> DataFrame:
    """Per location, the newest accepted response's values (ties: higher id).

    Time and id alone tell the newest response of each location; only then are
    the payloads of those few fetched and parsed.
    """
    accepted = feed_accept(responses)
    last = (accepted.groupBy("location_id")
            .agg(F.max(F.struct("ingested_at", "response_id")).alias("last"))
            .select("location_id", "last.ingested_at", "last.response_id"))
    newest = (accepted.join(last, ["location_id", "ingested_at", "response_id"], "left_semi")
              .dropDuplicates(["location_id"]))
    fields = payload_fields(F.col("body"))
    return newest.select("location_id", "response_id",
                         fields["temperature_2m"].alias("temperature_2m"),
                         fields["wind_speed_10m"].alias("wind_speed_10m"),
                         "ingested_at", F.col("body").alias("raw_json"))


def feed_health_by_location(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per known location: responses landed, accepted, rejected, unreadable,
    without temperature, and the last landing time (zeros where none landed).
    """
    ok = F.col("status_code") == 200
    doc = json_document(F.col("body"))
    readable = doc.isNotNull()
    temperature = F.try_variant_get(doc, "$.current.temperature_2m", "double")
    per_location = responses.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("rejected"),
        F.count_if(ok & ~readable).alias("unreadable"),
        F.count_if(ok & readable & temperature.isNull()).alias("no_temperature"),
        F.max("ingested_at").alias("last_ingested_at"))
    counts = ["responses", "accepted", "rejected", "unreadable", "no_temperature"]
    return (locations.select("location_id", "location_name")
            .join(per_location, "location_id", "left")
            .select("location_id", "location_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    "last_ingested_at"))


def feed_gaps_by_location(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per known location: accepted measurements, first and last landing, the
    longest gap between consecutive accepted landings (hours) and the number
    of calendar days between the first and last landing without any.

    Gaps are found in two levels so that a location with a large share of
    the responses is never ordered inside one task: consecutive gaps within
    each (location, landing day), then, per location, the gaps that cross
    from one day with data to the next - one row per day, not per response.
    """
    accepted = (feed_accept(responses)
                .select("location_id", "ingested_at",
                        F.to_date("ingested_at").alias("day"),
                        F.unix_micros("ingested_at").alias("us")))
    within = Window.partitionBy("location_id", "day").orderBy("us")
    daily = (accepted
             .withColumn("gap", F.col("us") - F.lag("us").over(within))
             .groupBy("location_id", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first_us"),
                  F.max("us").alias("last_us"), F.max("gap").alias("gap")))
    across = Window.partitionBy("location_id").orderBy("day")
    days = daily.withColumn("cross_gap", F.col("first_us") - F.lag("last_us").over(across))
    per_location = days.groupBy("location_id").agg(
        F.sum("n").alias("accepted"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.greatest(F.max("gap"), F.max("cross_gap")).alias("gap_us"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return (locations.select("location_id", "location_name")
            .join(per_location, "location_id", "left")
            .select("location_id", "location_name",
                    F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted"),
                    F.timestamp_micros("first_us").alias("first_ingested_at"),
                    F.timestamp_micros("last_us").alias("last_ingested_at"),
                    (F.col("gap_us") / 3.6e9).alias("longest_gap_hours"),
                    (F.datediff("last_day", "first_day") + 1 - F.col("days_with_data"))
                    .cast("long").alias("days_without_data")))


MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _measured_at(doc: Column) -> Column:
    """The time of a payload's measurement, without zone; null if unreadable."""
    minute = F.try_variant_get(doc, "$.current.time", "string")
    return F.when(minute.rlike(MINUTE_PATTERN), minute.try_cast("timestamp_ntz"))


def _number(value: Column) -> Column:
    """A JSON number as double; null for anything else."""
    return F.when(F.schema_of_variant(value).rlike(NUMBER_TYPES), value.try_cast("double"))


def _mean(values: str) -> Column:
    """A mean that does not depend on the order of rows, as that of doubles does."""
    return F.avg(F.col(values).cast("decimal(24,10)")).cast("double")


def daily_readings(responses: DataFrame) -> DataFrame:
    """``response_id, location_id, temperature, wind, day`` of the accepted responses.

    ``day`` is that of the measurement. Responses without a readable time are left out;
    a measurement that is absent or no number is null.
    """
    doc = json_document(F.col("body"))

    def number(path: str) -> Column:
        return _number(F.try_variant_get(doc, path, "variant"))

    return feed_accept(responses).select(
        "response_id", "location_id", number("$.current.temperature_2m").alias("temperature"),
        number("$.current.wind_speed_10m").alias("wind"),
        _measured_at(doc).cast("date").alias("day")).where("day is not null")


def daily_weather(readings: DataFrame) -> DataFrame:
    """Daily figures per location, each ``response_id`` counted once."""
    return (readings.dropDuplicates(["location_id", "day", "response_id"])
            .groupBy("location_id", "day").agg(
                F.count("*").alias("readings"), _mean("temperature").alias("mean_temperature"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                F.max("wind").alias("max_wind_speed")))


def hourly_forecast(responses: DataFrame) -> DataFrame:
    """The last forecast for each location and hour, beside what was measured in it.

    Kept payloads may hold a temperature per hour, from midnight UTC of the day they
    were made. The newest number counts; a gap in a later forecast does not remove
    it. Responses without a readable time are left out.
    """
    doc = json_document(F.col("body"))
    # Counting each response once comes first, so that later conditions do not
    # make Spark read the payloads again.
    made = feed_accept(responses).select(
        "response_id", "location_id", wall_seconds(_measured_at(doc)).alias("made"),
        _number(F.try_variant_get(doc, "$.current.temperature_2m", "variant")).alias("temperature"),
        F.transform(F.try_variant_get(doc, "$.hourly.temperature_2m", "array<variant>"),
                    _number).alias("hours")).dropDuplicates(["response_id"])
    forecast = (made.select("response_id", "location_id", "made",
                            F.posexplode("hours").alias("number", "forecast"))
                .where("made is not null and forecast is not null")
                .withColumn("hour", F.expr("made - made % 86400 + number * 3600"))
                .groupBy("location_id", "hour").agg(
                    F.max(F.struct("made", "response_id", "forecast")).alias("last")))
    measured = made.groupBy("location_id", F.expr("made - made % 3600").alias("hour")).agg(
        _mean("temperature").alias("measured"))
    return forecast.join(measured, ["location_id", "hour"], "left").select(
        "location_id", F.timestamp_seconds("hour").alias("hour"), "last.forecast",
        F.timestamp_seconds("last.made").alias("forecast_at"), "measured")
