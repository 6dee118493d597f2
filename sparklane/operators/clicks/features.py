"""Feature crosses for ad log rows. A feature is identified by a `kind`, a `term` and a numeric context `ctx`:

kind 1: how many tokens the query shares (ctx) with the keyword (term 1), the title (2) or the description (3)
kind 2: a query token crossed with the ad
kind 3: a user attribute crossed with the advertiser
kind 4: a query token crossed with the advertiser
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import ALL
from sparklane.functions.tokens import count_matching_pairs, term_frequencies
from sparklane.operators.clicks.ad_log import click_rate, impression_and_click_aggs
from sparklane.operators.ordering import NumberedRows, number_rows
from sparklane.operators.placement import (
    PARTITION_ID,
    target_partition_id,
    partition_count,
    partition_key,
    repartition_by_id,
)
from sparklane.operators.sizing import task_count, will_broadcast
from sparklane.operators.skew import JoinKey, find_hot_keys
from sparklane.storage.workspace import store_with_metrics, stage

FEATURE_KEY = ("kind", "term", "ctx")
LABEL_COLUMNS = ("positives", "negatives")
HIT_COLUMNS = ("keyword_hits", "title_hits", "description_hits")

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

# Replicate all of an ad's features to each of its partitions only while the row-weighted average number of
# partitions per ad is within this limit.
_MAX_PARTITIONS_PER_AD = 2

# Each feature family is (kind, SQL for its terms and their amounts, context column).
_FEATURE_FAMILIES = (
    *(
        ("1", f"array(struct('{term}' AS term, 1 AS amount))", hit_col)
        for term, hit_col in enumerate(HIT_COLUMNS, start=1)
    ),
    ("2", "query_terms", "ad_id"),
    ("3", "attr_terms", "advertiser_id"),
    ("4", "query_terms", "advertiser_id"),
)


def build_feature_rows(joined_df: DataFrame) -> DataFrame:
    """Select the feature inputs from the `star_join` output and add `positives` and `negatives`.

    These count the examples labelled 1 and 0 that a row represents. Both are 0 for an unusable row.
    """
    return joined_df.select(
        *(
            "row_id",
            "click",
            "impression",
            "usable",
            "ad_id",
            "advertiser_id",
            "query_id",
            "ad_position",
        ),
        F.expr("bigint(IF(usable, click, 0)) AS positives"),
        F.expr("bigint(IF(usable, impression - click, 0)) AS negatives"),
        *(
            count_matching_pairs(hit_col.replace("hits", "list"), "query_list").alias(
                hit_col
            )
            for hit_col in HIT_COLUMNS
        ),
        term_frequencies(F.col("query_list")).alias("query_terms"),
        term_frequencies(F.col("attr_list")).alias("attr_terms"),
    )


def build_crossed_features(feature_rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each feature row into one row per distinct feature, with its `amount`. Requires no shuffle."""
    families_sql = ", ".join(
        f"struct('{kind}' AS kind, {terms} AS terms, {ctx} AS ctx)"
        for kind, terms, ctx in _FEATURE_FAMILIES
    )
    by_family = feature_rows.selectExpr(*keep_cols, f"inline(array({families_sql}))")
    return by_family.selectExpr(*keep_cols, "kind", "ctx", "inline(terms)").select(
        *keep_cols, *FEATURE_KEY, "amount"
    )


def partition_by_advertiser(feature_rows: DataFrame) -> tuple[DataFrame, Column]:
    """Assign staged feature rows a `PARTITION_ID` that keeps most features in one partition while limiting skew.

    All features except the few of kind 1 refer to an advertiser or an ad, so rows are co-located by advertiser. Hot
    advertisers are salted by ad, and hot ads by row. Also returns a boolean column indicating whether a feature's
    context is split across partitions.
    """
    entry_count = F.zeroifnull(
        F.sum(len(HIT_COLUMNS) + 2 * F.size("query_terms") + F.size("attr_terms"))
    )
    partitions = task_count(
        feature_rows.sparkSession, feature_rows.agg(entry_count).first()[0]
    )
    advertiser_key, ad_key = find_hot_keys(
        feature_rows, ["advertiser_id"], ["ad_id"], partitions=partitions
    )
    assigned_df = feature_rows.select(
        "*",
        target_partition_id(
            partitions,
            "advertiser_id",
            advertiser_key.salt_of("ad_id"),
            ad_key.salt_of("row_id"),
        ),
    )
    ad_stats = (
        assigned_df.filter(~ad_key.is_hot())
        .groupBy("ad_id")
        .agg(F.count("*").alias("n"), F.count_distinct(PARTITION_ID).alias("homes"))
    )
    exceeds_partition_limit = bool(
        ad_stats.agg(
            F.expr(f"sum(n * homes) > {_MAX_PARTITIONS_PER_AD} * sum(n)")
        ).first()[0]
    )
    is_hot_advertiser, is_hot_ad = (
        JoinKey(["ctx"], key.hot).is_hot() for key in (advertiser_key, ad_key)
    )
    return assigned_df, F.when(
        F.col("kind") == "2", is_hot_ad | F.lit(exceeds_partition_limit)
    ).otherwise(is_hot_advertiser)


def feature_name(entry: Column) -> Column:
    """Return an entry's feature name: its `FEATURE_KEY` fields joined by '|'."""
    return F.concat_ws("|", *(entry[field] for field in FEATURE_KEY))


def build_feature_dictionary(feature_rows: DataFrame) -> NumberedRows:
    """Return each distinct feature with a 1-based `feature_id`, its `row_count` and its `occurrences`.

    `label_amount` is the larger of the feature's total amounts in the positive and the negative examples.
    """
    by_feature = build_crossed_features(feature_rows, *LABEL_COLUMNS).groupBy(
        *FEATURE_KEY
    )
    label_amount = F.expr(
        "greatest(sum(amount * positives), sum(amount * negatives)) AS label_amount"
    )
    return number_rows(
        by_feature.agg(*_frequency_aggs(), label_amount),
        "feature_id",
        start=1,
        release_shuffles=True,
    )


def index_features(
    feature_rows: DataFrame,
    dictionary: DataFrame,
    *keep_cols: str,
    how: str = "inner",
    named: bool = False,
) -> DataFrame:
    """Join the crossed features of each `row_id` to the dictionary, dropping `FEATURE_KEY` unless `named` is set.

    The crossed features are never shuffled. If the dictionary is too large to broadcast, rows are assigned by
    `partition_by_advertiser` and keep their `PARTITION_ID`, and each partition receives the dictionary entries it
    needs. Entries are looked up by context, or by individual term where the context is split across partitions.
    """
    drop_cols = () if named else FEATURE_KEY
    if will_broadcast(dictionary):
        return (
            build_crossed_features(feature_rows, "row_id", *keep_cols)
            .join(dictionary, list(FEATURE_KEY), how)
            .drop(*drop_cols)
        )
    assigned_df, is_split = partition_by_advertiser(feature_rows)
    term_hash = F.when(is_split, F.xxhash64("term")).otherwise(0).alias("_part")
    required_keys = (
        build_crossed_features(assigned_df, PARTITION_ID)
        .select(PARTITION_ID, "kind", "ctx", term_hash)
        .distinct()
    )
    required_entries = (
        dictionary.select("*", term_hash)
        .join(required_keys.hint("shuffle_hash"), ["ctx", "kind", "_part"])
        .drop("_part")
    )
    crossed_df = build_crossed_features(
        repartition_by_id(assigned_df, partition_count(assigned_df)),
        PARTITION_ID,
        "row_id",
        *keep_cols,
    )
    return crossed_df.join(
        repartition_by_id(required_entries, partition_count(assigned_df)).hint(
            "shuffle_hash"
        ),
        [PARTITION_ID, *FEATURE_KEY],
        how,
    ).drop(*drop_cols)


def build_sparse_rows(
    feature_rows: DataFrame, dictionary: DataFrame, *keep_cols: str, named: bool = False
) -> DataFrame:
    """Collect each row's indexed features into an `entries` array sorted by `feature_id`."""
    indexed_df = index_features(feature_rows, dictionary, *keep_cols, named=named)
    metadata_cols = [
        name
        for name in dictionary.drop("feature_id").columns
        if name in indexed_df.columns
    ]
    entries = F.sort_array(
        F.collect_list(F.struct("feature_id", "amount", *metadata_cols))
    )
    return (
        indexed_df.groupBy("row_id", *keep_cols, *partition_key(indexed_df))
        .agg(entries.alias("entries"))
        .drop(PARTITION_ID)
    )


def compute_feature_rates(feature_rows: DataFrame) -> DataFrame:
    """Compute each feature's row count, impressions, clicks, click rate and `lift` over all usable rows."""
    overall_click_rate = F.expr("nullif(sum(click) / sum(impression), 0)")
    usable_df, metrics = store_with_metrics(
        stage, feature_rows.filter("usable"), click_rate=overall_click_rate
    )
    by_feature = build_crossed_features(usable_df, "click", "impression").groupBy(
        *FEATURE_KEY
    )
    rates = by_feature.agg(
        F.count("*").alias("row_count"), *impression_and_click_aggs()
    ).select("*", click_rate())
    return rates.withColumn("lift", F.col("click_rate") / F.lit(metrics.click_rate))


def compute_feature_sparsity(feature_rows: DataFrame) -> DataFrame:
    """Count `features` and `occurrences` per kind and row-count bucket, each covering `[min_rows, 2 * min_rows)`."""
    frequencies = (
        build_crossed_features(feature_rows)
        .groupBy(*FEATURE_KEY)
        .agg(*_frequency_aggs())
    )
    min_rows = F.expr("shiftleft(1L, length(bin(row_count)) - 1) AS min_rows")
    return frequencies.groupBy("kind", min_rows).agg(
        F.count("*").alias("features"), F.sum("occurrences").alias("occurrences")
    )


def estimate_feature_counts(feature_rows: DataFrame) -> DataFrame:
    """Return exact `occurrences` and approximate `distinct_features` per kind and for '(all)'.

    Tasks shuffle HyperLogLog sketches rather than individual features.
    """
    kind_stats = (
        build_crossed_features(feature_rows)
        .groupBy("kind")
        .agg(
            F.sum("amount").alias("occurrences"),
            F.hll_sketch_agg(F.xxhash64(*FEATURE_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    totals = kind_stats.rollup("kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.hll_sketch_estimate("sketch")).alias("distinct_features"),
    )
    return totals.fillna(ALL)


def _frequency_aggs() -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum("amount").alias("occurrences")]
