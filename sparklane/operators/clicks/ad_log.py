"""Ad log validation and aggregation. Each row holds an ad's `impression` and `click` counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import UNKNOWN
from sparklane.operators.subtotals import cube_with_distinct_counts

VALID = "ok"
TOO_FEW_FIELDS = "too_few_fields"

_IDS = (
    "ad_id",
    "advertiser_id",
    "query_id",
    "keyword_id",
    "title_id",
    "description_id",
    "user_id",
)
_REQUIRED_FIELDS_CONDITION = " AND ".join(
    f"{name} IS NOT NULL" for name in ("click", "impression", *_IDS)
)
_VALID_COUNTS_CONDITION = "impression > 0 AND click BETWEEN 0 AND impression"


def row_status() -> Column:
    """Return the first matching validation status: 'missing_value', 'no_impressions', 'bad_clicks' or 'ok'."""
    return (
        F.when(~F.expr(_REQUIRED_FIELDS_CONDITION), "missing_value")
        .when(F.col("impression") < 1, "no_impressions")
        .when(~F.expr(_VALID_COUNTS_CONDITION), "bad_clicks")
        .otherwise(VALID)
    )


def filter_valid_rows(log_df: DataFrame) -> DataFrame:
    """Keep rows with status 'ok', using a filter that supports predicate pushdown."""
    return log_df.filter(f"{_REQUIRED_FIELDS_CONDITION} AND {_VALID_COUNTS_CONDITION}")


def has_valid_counts() -> Column:
    """Return whether `impression` is positive and `click` is between 0 and `impression`. Never null."""
    return F.expr(f"({_VALID_COUNTS_CONDITION}) IS TRUE")


def slot_label() -> Column:
    """Return `ad_position` as the string column `slot`, replacing nulls with `UNKNOWN`."""
    return F.coalesce(F.col("ad_position").cast("string"), F.lit(UNKNOWN)).alias("slot")


def impression_and_click_aggs() -> list[Column]:
    """Return aggregate expressions for total impressions (`shown`) and total clicks (`clicked`)."""
    return [F.sum("impression").alias("shown"), F.sum("click").alias("clicked")]


def click_rate() -> Column:
    """Return the click-through rate (CTR), `clicked` divided by `shown`."""
    return (F.col("clicked") / F.col("shown")).alias("click_rate")


def click_rate_rollup(valid_df: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, CTR and distinct ad and user counts by advertiser and slot, with all subtotals."""
    cube = cube_with_distinct_counts(
        valid_df.select(
            "*", F.col("advertiser_id").cast("string").alias("advertiser"), slot_label()
        ),
        ["advertiser", "slot"],
        sums={"shown": F.col("impression"), "clicked": F.col("click")},
        distinct={"ad_count": "ad_id", "user_count": "user_id"},
    )
    return cube.select(
        "advertiser", "slot", "shown", "clicked", click_rate(), "ad_count", "user_count"
    )
