"""Validate the price provider's JSON responses, select one per symbol and explode it into bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import parse_date, parse_decimal
from barloom.schemas import BAR_NUMERIC_COLUMNS, RAW_CSV_HEADERS

# Maps each numeric bar column to the provider's field name.
PROVIDER_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

OK = "ok"
NOT_ASKED = "not_asked"

_PARTS_DDL = "array<struct<daily: map<string, map<string, string>>, seal: string>>"
_ENVELOPE_DDL = f"parts {_PARTS_DDL}, rejected string"
# The scientific notation that the parsers emit for very large or small unquoted JSON numbers.
_NUMBER_TOKEN_PATTERN = r"-?\d(?:\.\d+)?E[+-]?\d+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_responses(
    responses_df: DataFrame, required: Sequence[str] = BAR_NUMERIC_COLUMNS
) -> DataFrame:
    """Parse each ``body`` and add ``daily``, ``entries``, ``status`` and ``missing_columns``.

    The status is the first failed check: ``unreadable`` (not exactly one complete JSON object),
    ``refused`` (no ``daily`` object), ``empty``, ``missing_columns`` (a required field is absent
    from every entry) or ``bad_date``. Otherwise it is ``ok``, even if some values are invalid.
    """
    parsed_df = _with_daily_entries(responses_df)
    missing_headers = (
        F.when(~_has_field(PROVIDER_FIELDS[name]), RAW_CSV_HEADERS[name])
        for name in required
    )
    missing_columns = F.col("missing_columns")
    has_bad_date = F.exists(F.map_keys("daily"), lambda key: parse_date(key).isNull())
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("daily").isNull(), "refused")
        .when(F.col("entries") == 0, "empty")
        .when(missing_columns != "", "missing_columns")
        .when(has_bad_date, "bad_date")
        .otherwise(OK)
    )
    return (
        parsed_df.withColumn(
            "entries", F.array_size(F.map_keys("daily")).cast("bigint")
        )
        .withColumn("missing_columns", F.concat_ws(",", *missing_headers))
        .withColumn("status", status)
        .withColumn(
            "missing_columns",
            F.when(F.col("status") == "missing_columns", missing_columns),
        )
        .drop("readable")
    )


def summarize_fetch_outcomes(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each symbol's first valid response, if any, and the status of its last attempt.

    The ``extra_columns`` are taken from the first valid response.
    """
    valid_response_id = F.when(F.col("status") == OK, F.col("response_id"))
    return parsed_df.groupBy("symbol").agg(
        F.min(valid_response_id).alias("response_id"),
        *(
            F.min_by(name, valid_response_id).alias(name)
            for name in ("daily", *extra_columns)
        ),
        F.count("*").alias("responses"),
        F.max_by("status", "response_id").alias("last_status"),
        F.max_by("fetched_at", "response_id").alias("last_fetched_at"),
    )


def summarize_outcomes_for_symbols(
    parsed_df: DataFrame, symbols_df: DataFrame
) -> DataFrame:
    """Return :func:`summarize_fetch_outcomes` for the given distinct symbols, requested or not."""
    outcomes_df = symbols_df.join(summarize_fetch_outcomes(parsed_df), "symbol", "left")
    return outcomes_df.fillna({"responses": 0, "last_status": NOT_ASKED})


def get_failed_symbols(outcomes_df: DataFrame) -> DataFrame:
    """Return the symbols that have no valid response, with their last status."""
    failed_df = outcomes_df.filter(F.col("response_id").isNull())
    return failed_df.select("symbol", "responses", "last_status", "last_fetched_at")


def response_summary_columns(latest: int | None = None) -> dict[str, Column]:
    """Return ``records``, ``first_date`` and ``last_date`` expressions for a response's bars."""
    date_keys = _selected_date_keys(latest)
    return {
        "records": F.zeroifnull(F.array_size(date_keys)).cast("bigint"),
        "first_date": F.array_min(date_keys).try_cast("date"),
        "last_date": F.array_max(date_keys).try_cast("date"),
    }


def explode_bars(responses_df: DataFrame, latest: int | None = None) -> DataFrame:
    """Explode ``daily`` into one typed row per entry, optionally only the ``latest`` entries."""
    passthrough_columns = [name for name in responses_df.columns if name != "daily"]
    if latest is not None:
        responses_df = responses_df.withColumn(
            "first_key", F.array_min(_selected_date_keys(latest))
        )
    entries_df = responses_df.select("*", F.explode("daily").alias("key", "fields"))
    if latest is not None:
        entries_df = entries_df.filter(F.col("key") >= F.col("first_key"))
    numeric_columns = (
        _parse_number(F.col("fields")[field]).alias(c)
        for c, field in PROVIDER_FIELDS.items()
    )
    return entries_df.select(
        F.col("key").try_cast("date").alias("trade_date"),
        *numeric_columns,
        *passthrough_columns,
    )


def _selected_date_keys(latest: int | None) -> Column:
    """Return all date keys or only the ``latest``. Validated yyyy-MM-dd keys sort by date."""
    date_keys = F.map_keys("daily")
    return (
        date_keys
        if latest is None
        else F.slice(F.sort_array(date_keys, asc=False), 1, latest)
    )


def _with_daily_entries(responses_df: DataFrame) -> DataFrame:
    """Add ``readable`` and ``daily``, a nested map of date to field name to string value.

    Spark's JSON parsers stop after the first value and ignore trailing text. To detect this, the
    body is wrapped in an array and followed by its hash as a sentinel. The body is a single
    complete value if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64("body").cast("string")
    # Quoted scientific notation is not a valid decimal. Pad it to tell it from unquoted numbers.
    padded_body = F.regexp_replace("body", f'"({_NUMBER_TOKEN_PATTERN})"', '"$1 "')
    body = F.when(F.col("body").rlike(r'E[+-]?\d+"'), padded_body).otherwise(
        F.col("body")
    )
    envelope = F.concat(
        F.lit('{"parts":['), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    # from_json also rejects valid JSON with another schema. The slower variant parser accepts it.
    fallback_parts = F.try_variant_get(
        F.try_parse_json("parsed.rejected"), "$.parts", _PARTS_DDL
    )
    parts = F.when(F.col("parsed.rejected").isNull(), F.col("parsed.parts")).otherwise(
        fallback_parts
    )
    payload = F.get("parts", 0)
    trailer = F.get("parts", 1)
    return (
        responses_df.withColumn(
            "parsed", F.from_json(envelope, _ENVELOPE_DDL, _STRICT_JSON_OPTIONS)
        )
        .withColumn("parts", parts)
        .withColumn(
            "readable", payload.isNotNull() & trailer["seal"].eqNullSafe(sentinel)
        )
        .withColumn("daily", F.when(F.col("readable"), payload["daily"]))
        .drop("parsed", "parts")
    )


def _parse_number(text: Column) -> Column:
    scientific_value = F.when(
        text.rlike(rf"\A{_NUMBER_TOKEN_PATTERN}\z"), text.try_cast("double")
    )
    return F.coalesce(parse_decimal(text), scientific_value)


def _has_field(field: str) -> Column:
    return F.exists(
        F.map_values("daily"),
        lambda entry: entry.isNotNull() & F.map_contains_key(entry, field),
    )
