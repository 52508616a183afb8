"""Data quality metrics for the quote service: failed polls, missing assets and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    array_intersect,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    map_keys,
    schema_of_variant,
    size,
    split,
    transform,
    trim,
    when,
)

from wickline.functions.clock import HOUR_S, floor_time
from wickline.functions.prices import sum_counts_if
from wickline.functions.variants import json_as, json_type
from wickline.operators import quotes
from wickline.operators.joins import join_summary, union_all
from wickline.scratch import materialize


def hourly_outcomes(polls: DataFrame) -> DataFrame:
    """Return hourly counts of polls by outcome, ticks, and valid quotes lost in spoiled polls."""
    valid_records = F.filter("records", quotes.is_valid_record)
    outcome = col("outcome")
    return (
        quotes.parse_polls(polls)
        .groupBy("poll_id", "fetched_at", "outcome", size(valid_records).alias("valid"))
        .agg(count("*").alias("copies"))
        .groupBy(floor_time("fetched_at", HOUR_S).alias("hour"))
        .agg(
            count("*").alias("polls"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(outcome == quotes.NO_DATA).alias("no_data"),
            count_if(outcome == quotes.SPOILED).alias("spoiled"),
            count_if(outcome == quotes.GOOD).alias("good"),
            sum_counts_if(outcome == quotes.GOOD, "valid").alias("ticks"),
            sum_counts_if(outcome == quotes.SPOILED, "valid").alias("lost_ticks"),
        )
    )


def request_coverage(polls: DataFrame) -> DataFrame:
    """Count the answered polls in which each asset id was requested, missing or unsolicited."""
    requested_ids = transform(split("requested_ids", ","), lambda item: trim(item))
    responses = (
        quotes.parse_documents(
            polls.filter(col("requested_ids").isNotNull()), quotes.SYMBOL_ONLY_SCHEMA
        )
        .filter(col("data").isNotNull())
        .select(
            "poll_id",
            "fetched_at",
            array_remove(requested_ids, "").alias("asked"),
            map_keys("data").alias("returned"),
        )
        .distinct()
    )
    ids_by_status = create_map(
        lit("served"),
        array_intersect("asked", "returned"),
        lit("missing"),
        array_except("asked", "returned"),
        lit("unasked"),
        array_except("returned", "asked"),
    )
    status = col("status")
    return (
        responses.select("fetched_at", explode(ids_by_status).alias("status", "ids"))
        .select("fetched_at", "status", explode("ids").alias("asset_id"))
        .groupBy("asset_id")
        .agg(
            count_if(status != "unasked").alias("asked"),
            count_if(status == "missing").alias("missing"),
            count_if(status == "unasked").alias("unasked"),
            F.max(when(status == "missing", col("fetched_at"))).alias(
                "last_missing_at"
            ),
        )
    )


def field_profile(polls: DataFrame) -> DataFrame:
    """Return occurrence counts and first/last seen times per record field path and JSON type.

    Records have few distinct schemas, so they are counted by schema in one pass and only one
    representative of each is flattened, level by level. Duplicate polls are detected by id and
    divided out of the counts, which avoids shuffling response bodies to deduplicate them.
    """
    duplicate_counts = (
        polls.groupBy("poll_id").agg(count("*").alias("copies")).filter("copies > 1")
    )
    level = (
        join_summary(
            quotes.explode_records(polls, quotes.FULL_RECORD_SCHEMA),
            duplicate_counts,
            ["poll_id"],
            "left",
        )
        .fillna({"copies": 1})
        .groupBy(schema_of_variant("record").alias("shape"), "copies")
        .agg(
            expr("count(*) div copies").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            any_value("record").alias("value"),
        )
        .withColumn("path", lit(None).cast("string"))
    )
    levels = []
    while not levels or not level.isEmpty():
        levels.append(materialize(_explode_objects(level)))
        level = levels[-1].filter(col("json_type") == "object")
    return (
        union_all(levels)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _explode_objects(df: DataFrame) -> DataFrame:
    """Explode the JSON objects in ``value`` into one row per direct child field."""
    field = explode(json_as(col("value"), "map<string, variant>")).alias(
        "name", "value"
    )
    return (
        df.select("occurrences", "first_seen", "last_seen", "path", field)
        .withColumn("path", concat_ws(".", "path", "name"))
        .withColumn("json_type", json_type(col("value")))
        .drop("name")
    )
