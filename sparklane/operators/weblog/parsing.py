"""Parse raw access log lines into page views.

The line format is `ip - - [yyyy-MM-dd HH:mm:ss] "GET /path HTTP/1.1" status bytes "referrer" "agent" "-"`.
Missing fields are parsed as null, and the line still counts towards metrics that don't need them.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions import urls
from sparklane.functions.text import split_literal, split_part
from sparklane.functions.times import TIME_PATTERN
from sparklane.operators.columns import compute_once
from sparklane.operators.sizing import broadcast_if_small

# Device classes, matched as substrings of the user agent. The first match wins.
MOBILE_DEVICES = ("Android", "iPhone")
OTHER_DEVICE = "Default"

# Indices of the quoted fields after splitting a line on double quotes.
_REQUEST, _REFERRER, _AGENT = 1, 3, 5


def client_ip() -> Column:
    """Extract the client IP as the text before the first space in `line`. The address is not validated."""
    return F.substring_index("line", " ", 1)


def log_time() -> Column:
    """Parse the timestamp in the first square brackets of `line`, returning null if it is invalid."""
    bracketed = F.substring("line", F.instr("line", "["), len("[yyyy-MM-dd HH:mm:ss]"))
    return F.regexp_extract(bracketed, rf"\[({TIME_PATTERN})\]", 1).try_cast(
        "timestamp_ntz"
    )


def device_class(user_agent: Column) -> Column:
    """Classify a user agent as 'Android', 'iPhone' or 'Default'. A null user agent returns null."""
    matches = (F.when(user_agent.contains(device), device) for device in MOBILE_DEVICES)
    return F.coalesce(*matches, F.when(user_agent.isNotNull(), OTHER_DEVICE))


def is_mobile() -> Column:
    """Return a predicate that is true when `device` is a mobile device."""
    return F.col("device").isin(*MOBILE_DEVICES)


def parse_lines(log: DataFrame) -> DataFrame:
    """Add `ip`, `logged_at`, `path`, `referrer`, `agent`, `device` and `well_formed`, without trimming or decoding."""
    views = compute_once(log, quoted=split_literal("line", '"'), logged_at=log_time())
    path = split_part(F.get("quoted", _REQUEST), " ", 1)
    user_agent = F.get("quoted", _AGENT)
    return views.select(
        *log.columns,
        client_ip().alias("ip"),
        "logged_at",
        path.alias("path"),
        F.get("quoted", _REFERRER).alias("referrer"),
        user_agent.alias("agent"),
        device_class(user_agent).alias("device"),
        (F.isnotnull("logged_at") & user_agent.isNotNull() & path.isNotNull()).alias(
            "well_formed"
        ),
    )


def strip_query_string(path: Column | str) -> Column:
    """Remove the query string from a path."""
    return F.substring_index(path, "?", 1)


def with_search(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Add the referring search `engine` and its undecoded `keyword`. Both are null for non-search traffic.

    `engines` has one row per `host`, where `param` names the query parameter that holds the keyword. If the
    referrer lacks that parameter, the keyword is an empty string.
    """
    engine_lookup = broadcast_if_small(
        engines.select(F.col("host").alias("engine"), "param")
    )
    joined = views.join(
        engine_lookup, urls.extract_host("referrer") == F.col("engine"), "left"
    )
    keyword = F.when(
        F.isnotnull("engine"), urls.extract_parameter_value("referrer", "param")
    )
    return joined.withColumn("keyword", keyword).drop("param")


def filter_search_referrals(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Return the views referred by a known search engine, with `engine` and `keyword` added."""
    return with_search(views, engines).filter(F.isnotnull("engine"))


def log_date(logged_at: Column | str = "logged_at") -> Column:
    """Return a line's partition date from its log timestamp, falling back to its ingestion time (`landed_at`)."""
    return F.to_date(F.coalesce(logged_at, "landed_at"))


def filter_by_log_dates(log: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter lines to `dates`. Backfills use this so that late-arriving lines don't overwrite another day's data."""
    return log.filter(log_date(log_time()).isin(*dates))


def deduplicate_lines(log: DataFrame) -> DataFrame:
    """Remove duplicate lines redelivered by the log shipper."""
    return log.dropDuplicates(["line_id", "line"])
