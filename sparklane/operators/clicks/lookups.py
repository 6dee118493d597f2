"""Deduplicate the ad log's five lookup tables and join them to the log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import split_fields
from sparklane.operators.clicks.ad_log import has_valid_counts
from sparklane.operators.columns import union_all
from sparklane.operators.placement import (
    PARTITION_ID,
    target_partition_id,
    repartition_by_id,
)
from sparklane.operators.sizing import will_broadcast
from sparklane.operators.skew import find_hot_keys, join_lookups
from sparklane.session import get_shuffle_partitions
from sparklane.storage.workspace import stage

TEXT_SOURCES = ("query", "keyword", "title", "description")
USER = "user"

# Listed in join order. Sources with shorter text come first because they pass through more shuffles.
SOURCES = (USER, *TEXT_SOURCES)

# Co-locating all lookup tables with the log costs about as much as shuffling the log this many times.
_MAX_LOG_SHUFFLES = 2

# Maps each source to its lookup table. The table's first column, `<source>_id`, is the join key.
Lookups = Mapping[str, DataFrame]


def deduplicate_lookups(raw_lookups: Lookups) -> Lookups:
    """Deduplicate each table by id, keeping the minimum text as `<source>_text` and the row count as `source_rows`.

    Rows with null or empty text are dropped, except in the user table, where attributes are optional.
    """
    tables = {}
    for source, raw_df in raw_lookups.items():
        text = F.coalesce(raw_df.columns[1], F.lit(""))
        valid_df = raw_df if source == USER else raw_df.filter(text != "")
        tables[source] = valid_df.groupBy(f"{source}_id").agg(
            F.min(text).alias(f"{source}_text"), F.count("*").alias("source_rows")
        )
    return tables


def text_list(source: str) -> Column:
    """Split a source's text into an array of attributes for users, or tokens for any other source."""
    if source == USER:
        return split_fields(F.col("user_text"), "\t").alias("attr_list")
    return split_fields(F.col(f"{source}_text"), "|").alias(f"{source}_list")


def star_join(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Inner join the log to all five lookup tables, adding the token and attribute arrays and a `usable` flag.

    Rows without an ad or an advertiser are dropped. Text is split only after the last join, because an array is
    several times larger to shuffle.
    """
    ad_rows = log.filter("ad_id IS NOT NULL AND advertiser_id IS NOT NULL")
    tables = [
        lookups[source].select(f"{source}_id", f"{source}_text") for source in SOURCES
    ]
    array_cols = (text_list(source) for source in (*TEXT_SOURCES, USER))
    if sum(not will_broadcast(table) for table in tables) > _MAX_LOG_SHUFFLES:
        joined_df = _join_colocated_lookups(ad_rows, tables)
    else:
        joined_df = join_lookups(ad_rows, *tables, spread_by="row_id")
    return joined_df.select(
        *log.columns, *array_cols, has_valid_counts().alias("usable")
    )


def count_join_losses(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Count each source's matched and unmatched log rows, rows unmatched only in that source, and unused ids."""
    lookup_ids = (
        lookups[s].selectExpr(f"'{s}' AS source", f"{s}_id AS id", "true AS known")
        for s in SOURCES
    )
    all_sources = log.sparkSession.tvf.explode(F.lit(list(SOURCES))).toDF("source")
    all_ids = union_all(_explode_source_ids(log, lookups), *lookup_ids, all_sources)
    id_stats = all_ids.groupBy("source", "id").agg(
        F.expr("count(matches) AS log_rows"),
        F.expr(f"count_if(matches = {len(SOURCES) - 1}) AS rows_with_one_loss"),
        F.expr("count(known) > 0 AS known"),
    )
    return id_stats.groupBy("source").agg(
        F.expr("sum(IF(known, log_rows, 0)) AS matched_rows"),
        F.expr("sum(IF(id IS NULL, log_rows, 0)) AS null_rows"),
        F.expr("sum(IF(NOT known AND id IS NOT NULL, log_rows, 0)) AS unknown_rows"),
        F.expr("count_if(NOT known AND id IS NOT NULL) AS unknown_ids"),
        F.expr("sum(IF(NOT known, rows_with_one_loss, 0)) AS only_cause_rows"),
        F.expr("count_if(known AND log_rows = 0) AS unused_ids"),
    )


def _join_colocated_lookups(log: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Return the log rows that match every table, shuffling the log only once.

    Each partition receives just the lookup rows it references. An advertiser's rows share most of their ids, so they
    are co-located unless the advertiser is a hot key.
    """
    partitions = get_shuffle_partitions(log.sparkSession)
    join_keys = [table.columns[0] for table in tables]
    advertiser_key, ad_key = find_hot_keys(log, ["advertiser_id"], ["ad_id"])
    assigned_df = log.select(
        "*",
        target_partition_id(
            partitions,
            "advertiser_id",
            advertiser_key.salt_of("ad_id"),
            ad_key.salt_of("row_id"),
        ),
    )
    referenced_ids = stage(
        assigned_df.select(
            PARTITION_ID, F.posexplode(F.array(*join_keys)).alias("table_no", "id")
        ).distinct()
    )
    joined_df = repartition_by_id(assigned_df, partitions)
    for table_no, (key, table) in enumerate(zip(join_keys, tables)):
        required_keys = referenced_ids.filter(F.col("table_no") == table_no).select(
            PARTITION_ID, F.col("id").alias(key)
        )
        colocated_lookup = repartition_by_id(
            required_keys.join(table, key), partitions
        ).withColumn(f"has_{key}", F.lit(1))
        # Left join and filter later: after an inner join, Spark would reshuffle the rows for the next join.
        joined_df = joined_df.join(colocated_lookup, [key, PARTITION_ID], "left")
    return joined_df.filter(
        sum(F.zeroifnull(f"has_{key}") for key in join_keys) == len(join_keys)
    )


def _explode_source_ids(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Unpivot each log row into one `id` per `source`, with the number of tables it matches as `matches`."""
    flag_tables = (
        lookups[source].selectExpr(f"{source}_id", f"1 AS in_{source}")
        for source in SOURCES
    )
    flagged_df = join_lookups(log, *flag_tables, spread_by="row_id", how="left")
    match_count = F.expr(" + ".join(f"zeroifnull(in_{source})" for source in SOURCES))
    source_ids = flagged_df.select(
        match_count.alias("matches"),
        *(F.col(f"{source}_id").alias(source) for source in SOURCES),
    )
    return source_ids.unpivot("matches", list(SOURCES), "source", "id")
