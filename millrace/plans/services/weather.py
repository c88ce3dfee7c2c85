"""Summarize the weather service's nested JSON responses by city."""

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, explode, isnotnull, lit, struct

from millrace.functions.columns import holds
from millrace.functions.json_values import get_array_elements, json_number, json_text
from millrace.operators.duplicates import deduplicate
from millrace.operators.frames import create_small_df
from millrace.plans.services.pulls import persist_response_log
from millrace.plans.tables import RUN_DATE, read_payloads
from millrace.session import run_concurrently
from millrace.sinks.exports import export_json
from millrace.sources.documents import parse_json_objects
from millrace.sources.responses import HTTP_OK
from millrace.sources.rest import Service, fetch
from millrace.storage import checkpoint, resolve_output_dir

# Alert thresholds (exclusive) for low temperature, high humidity and high wind speed.
FROST_BELOW = 0
HUMIDITY_ABOVE = 80
WIND_ABOVE = 10
ENDPOINTS = ("weather", "forecast")


def weather_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    cities: Sequence[str] = (),
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Land each city's latest weather and forecast, and export a combined summary with alerts.

    If ``service`` is given, data for ``cities`` is fetched from it.
    """
    if service is None:
        responses = read_payloads(spark, data_dir, *ENDPOINTS)
    else:
        response_log = fetch(_build_requests(spark, cities), service)
        responses = persist_response_log(response_log, "weather", output_dir, run_date)
    ok_responses = responses.filter(
        (col("http_status") == HTTP_OK) & isnotnull("request.city")
    )
    payloads = ok_responses.select(
        "source_name", "request.city", "received_at", "payload_id", "body"
    )
    parsed = parse_json_objects(payloads).drop("body")
    latest = checkpoint(
        deduplicate(
            parsed, ["source_name", "city"], ["received_at", "payload_id"], keep="last"
        )
    )
    current = latest.filter(col("source_name") == "weather")
    forecasts = latest.filter(col("source_name") == "forecast")
    export_dir = f"{resolve_output_dir(spark, output_dir)}/weather"
    *_, summary = run_concurrently(
        spark,
        lambda: export_json(current, f"{export_dir}/current", run_date),
        lambda: export_json(forecasts, f"{export_dir}/forecast", run_date),
        lambda: export_json(
            _summarize_weather(current, forecasts), f"{export_dir}/summary", run_date
        ),
    )
    return summary.read()


def _build_requests(spark: SparkSession, cities: Sequence[str]) -> DataFrame:
    endpoint_city_pairs = create_small_df(
        spark, product(ENDPOINTS, cities), "endpoint string, city string"
    )
    return endpoint_city_pairs.select(
        "endpoint",
        col("endpoint").alias("source_name"),
        struct("city").alias("request"),
        create_map(lit("q"), "city").alias("params"),
    )


def _summarize_weather(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    forecast_stats = (
        forecasts.select(
            "city", explode(get_array_elements("document", "$.list")).alias("entry")
        )
        .groupBy("city")
        .agg(
            F.min(json_number("entry", "$.main.temp_min")).alias("min_temperature"),
            F.max(json_number("entry", "$.main.temp_max")).alias("max_temperature"),
            avg(json_number("entry", "$.main.humidity")).alias("avg_humidity"),
        )
    )
    temperature = json_number("document", "$.main.temp")
    return current.join(forecast_stats, "city", "left").select(
        "city",
        temperature.alias("current_temperature"),
        json_text("document", "$.weather[0].description").alias("description"),
        *["min_temperature", "max_temperature", "avg_humidity"],
        holds(temperature < FROST_BELOW).alias("frost_alert"),
        holds(json_number("document", "$.main.humidity") > HUMIDITY_ABOVE).alias(
            "humidity_alert"
        ),
        holds(json_number("document", "$.wind.speed") > WIND_ABOVE).alias("wind_alert"),
    )
