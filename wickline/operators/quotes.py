"""Parse raw quote service responses into records and ticks.

A response looks like ``{"data": {"<asset id>": {"symbol": ..., "quote": {"USD": {"price": ...``.
Bodies are parsed once, and only the fields a job needs are passed downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    forall,
    inline,
    lit,
    ltrim,
    map_entries,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from wickline.functions.binding import with_pushdown_barrier
from wickline.functions.clock import floor_time
from wickline.functions.variants import (
    get_json_field,
    json_integer,
    json_number,
    json_string,
    parse_json_document,
)

# Poll outcomes: all records valid, at least one invalid record, no parseable data object.
GOOD = "good"
SPOILED = "spoiled"
NO_DATA = "no data"
DEFAULT_CURRENCY = "USD"

# Record read schemas. Leaf fields stay variants so that their JSON type can be checked.
FULL_RECORD_SCHEMA = "variant"
SYMBOL_ONLY_SCHEMA = "struct<symbol: variant>"
ALL_PRICES_SCHEMA = (
    "struct<symbol: variant, quote: map<string, struct<price: variant>>>"
)


def _single_price_schema(currency: str) -> str:
    return (
        f"struct<symbol: variant, quote: struct<`{currency}`: struct<price: variant>>>"
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Stop treating duplicate JSON keys as malformed. Spark only has a session setting for this."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_documents(polls: DataFrame, record_schema: str) -> DataFrame:
    """Add ``data``, a map of asset id to record; null if the body has no parseable data object."""
    _allow_duplicate_keys(polls)
    data = get_json_field(col("body"), "data", f"map<string, {record_schema}>")
    return with_pushdown_barrier(polls, "data", data)


def explode_records(polls: DataFrame, record_schema: str) -> DataFrame:
    """Explode polls into one row per ``asset_id`` and ``record``, without deduplicating."""
    record = explode("data").alias("asset_id", "record")
    return parse_documents(polls, record_schema).select("poll_id", "fetched_at", record)


def _symbol(record: Column) -> Column:
    return json_string(record["symbol"]).alias("symbol")


def _price(record: Column, currency: str) -> Column:
    return json_number(record["quote"][currency]["price"]).alias("price")


def _created_at() -> Column:
    return floor_time("fetched_at").alias("created_at")


def is_valid_record(record: Column) -> Column:
    """Return whether an element of a parsed poll's ``records`` has both a symbol and a price."""
    return record["symbol"].isNotNull() & record["price"].isNotNull()


def parse_polls(polls: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Return one row per input row, with the poll's ``outcome`` and parsed ``records``.

    Each poll is validated as a whole before its records are exploded, which avoids a shuffle.
    Only failed polls retain their ``body``.
    """

    def parse_entry(entry: Column) -> Column:
        record = entry["value"]
        return struct(
            entry["key"].alias("asset_id"), _symbol(record), _price(record, currency)
        )

    outcome = (
        when(col("records").isNull(), NO_DATA)
        .when(forall("records", is_valid_record), GOOD)
        .otherwise(SPOILED)
    )
    documents = parse_documents(polls, _single_price_schema(currency))
    records = transform(map_entries("data"), parse_entry)
    return with_pushdown_barrier(documents, "records", records).select(
        "poll_id",
        "fetched_at",
        outcome.alias("outcome"),
        "records",
        when(outcome != GOOD, col("body")).alias("body"),
    )


def extract_valid_ticks(parsed_polls: DataFrame) -> DataFrame:
    """Return the ticks of good polls, with their source ``poll_id`` and ``asset_id`` appended."""
    return (
        parsed_polls.filter(col("outcome") == GOOD)
        .select("poll_id", _created_at(), inline("records"))
        .select("symbol", "price", "created_at", "poll_id", "asset_id")
    )


def poll_row_counts(parsed_polls: DataFrame) -> DataFrame:
    """Return each good poll's record count as ``rows`` and its fetch timestamp as ``time``."""
    return parsed_polls.filter(col("outcome") == GOOD).select(
        "poll_id",
        size("records").cast("long").alias("rows"),
        col("fetched_at").alias("time"),
    )


def failed_polls(parsed_polls: DataFrame) -> DataFrame:
    """Return failed polls with the cause, service error and asset ids of invalid records."""
    _allow_duplicate_keys(parsed_polls)
    response = col("reply")
    trimmed_body = ltrim("body", lit(" \t\n\r"))
    cause = (
        when(coalesce(trimmed_body, lit("")) == "", "no reply")
        .when(response.isNull() & trimmed_body.startswith("{"), "broken json")
        .when(response.isNull(), "not json")
        .when(col("error_code") != 0, "refused")
        .when(col("outcome") == NO_DATA, NO_DATA)
        .otherwise("bad record")
    )

    def get_status_field(name: str) -> Column:
        return try_variant_get(response, f"$.status.{name}", "variant")

    failed = parsed_polls.filter(col("outcome") != GOOD)
    invalid_records = F.filter("records", lambda record: ~is_valid_record(record))
    return (
        with_pushdown_barrier(failed, "reply", parse_json_document(col("body")))
        .withColumn("error_code", json_integer(get_status_field("error_code")))
        .select(
            "poll_id",
            "fetched_at",
            cause.alias("cause"),
            "error_code",
            json_string(get_status_field("error_message")).alias("error_message"),
            "body",
            "outcome",
            invalid_records["asset_id"].alias("invalid_ids"),
        )
    )


def validate_records(polls: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Validate each record of each distinct poll independently.

    Rejected rows have a ``reason``. An unparseable poll produces one row with a null ``asset_id``.
    """
    record = col("record")
    reason = (
        when(col("asset_id").isNull(), NO_DATA)
        .when(col("symbol").isNull(), "no symbol")
        .when(col("price").isNull(), "bad price")
    )
    return (
        parse_documents(polls, _single_price_schema(currency))
        .filter(col("data").isNull() | (size("data") > 0))
        .select(
            "poll_id", _created_at(), explode_outer("data").alias("asset_id", "record")
        )
        .select(
            "poll_id",
            "asset_id",
            _symbol(record),
            _price(record, currency),
            "created_at",
        )
        .withColumn("reason", reason)
        .distinct()
    )


def extract_watchlist_ticks(
    polls: DataFrame, watchlist: DataFrame, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Return the valid records for the asset ids in ``watchlist``, deduplicating polls."""
    record = col("record")
    return (
        explode_records(polls, _single_price_schema(currency))
        .join(watchlist.select("asset_id"), "asset_id", "left_semi")
        .select(
            "poll_id",
            "asset_id",
            _symbol(record),
            _price(record, currency),
            _created_at(),
        )
        .dropna(subset=["symbol", "price"])
        .distinct()
    )


def extract_all_currency_ticks(polls: DataFrame) -> DataFrame:
    """Return one tick per record and quote currency that has a price, deduplicating polls."""
    quote = explode("record.quote").alias("currency", "quote")
    price = json_number(col("quote.price")).alias("price")
    return (
        explode_records(polls, ALL_PRICES_SCHEMA)
        .select("poll_id", "asset_id", _symbol(col("record")), _created_at(), quote)
        .select("poll_id", "asset_id", "currency", "symbol", price, "created_at")
        .dropna(subset=["symbol", "price"])
        .distinct()
    )


def sightings(polls: DataFrame) -> DataFrame:
    """Return observed (asset id, symbol) pairs regardless of price, without deduplicating polls."""
    return (
        explode_records(polls, SYMBOL_ONLY_SCHEMA)
        .select("asset_id", _symbol(col("record")), "fetched_at", "poll_id")
        .filter(col("symbol").isNotNull())
    )
