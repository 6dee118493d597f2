"""Salted joins and group aggregates for skewed keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.operators.sizing import will_broadcast
from sparklane.session import get_shuffle_partitions

SALT = "_salt"
GROUP_SALTS = 4096

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
_DETECTION_SAMPLE = 0.05

# A transformation that processes each row independently.
RowTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JoinKey:
    """Join key columns and the hot key values whose rows must be distributed across tasks.

    Rows with a hot key are salted, and the matching lookup row is replicated once per salt. `hot` maps each salt
    count to the hashes of the key values that use it. It only affects partitioning: the join result is the same
    regardless of which values are listed.
    """

    columns: Sequence[str]
    hot: Mapping[int, Sequence[int]] | None = None

    @property
    def salted_columns(self) -> list[str]:
        """The join columns, including the salt column if there are hot keys."""
        return [*self.columns, SALT] if self.hot else list(self.columns)

    def salt(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Salt the large side of the join. The salt is derived from `spread_by`, so task retries are deterministic."""
        return rows.withColumn(SALT, self.salt_of(spread_by)) if self.hot else rows

    def salt_of(self, spread_by: Column | str) -> Column:
        """Return the salt expression, which is 0 unless the row has a hot key."""
        return F.pmod(F.hash(spread_by), self._salt_count()) if self.hot else F.lit(0)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._salt_count() > 1 if self.hot else F.lit(False)

    def join_salted(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join the output of `salt` to a lookup table with one row per key."""
        if not self.hot:
            return salted_df.join(lookup_df, self.salted_columns, how)
        replicated_df = lookup_df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )
        return salted_df.join(replicated_df, self.salted_columns, how).drop(SALT)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Salt `rows` and join them to `lookup_df`."""
        return self.join_salted(self.salt(rows, spread_by), lookup_df, how)

    def _salt_count(self) -> Column:
        key_hash = f"xxhash64({', '.join(self.columns)})"
        cases = (
            f"WHEN {key_hash} IN ({'L, '.join(map(str, hashes))}L) THEN {n}"
            for n, hashes in self.hot.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def find_hot_keys(
    rows: DataFrame,
    *keys: Sequence[str],
    derive: RowTransform = _identity,
    partitions: int | None = None,
) -> list[JoinKey]:
    """Detect, in one sampling pass, the key values that would each fill more than half a shuffle partition.

    A key therefore has at most twice as many hot values as there are partitions. Each value's salt count scales
    with its share of the rows. If the key columns come from `derive(rows)`, `derive` is applied only to the sample.
    """
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    if partitions == 1 or not keys:
        return [JoinKey(key) for key in keys]
    key_hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in keys))).alias(
        "key_no", "value"
    )
    counts = (
        derive(rows.sample(_DETECTION_SAMPLE, seed=0))
        .select(key_hashes)
        .groupBy("key_no", "value")
        .count()
    )
    rows_per_partition = counts.agg(F.sum("count") / (len(keys) * partitions)).scalar()
    fill_ratios = counts.select(
        "key_no",
        "value",
        (F.col("count") / rows_per_partition).alias("partitions_filled"),
    )
    hot_keys = [defaultdict(list) for _ in keys]
    for key_index, key_hash, fill_ratio in sorted(
        fill_ratios.filter("partitions_filled > 0.5").collect()
    ):
        hot_keys[key_index][
            2 ** math.ceil(math.log2(fill_ratio * _SALTS_PER_PARTITION))
        ].append(key_hash)
    return [
        JoinKey(key, dict(hashes_by_salt_count))
        for key, hashes_by_salt_count in zip(keys, hot_keys)
    ]


def join_lookups(
    rows: DataFrame,
    *lookups: DataFrame,
    spread_by: Column | str,
    how: str = "inner",
    derive: RowTransform = _identity,
) -> DataFrame:
    """Join `derive(rows)` to each lookup table on their common columns. Each lookup must have one row per key.

    Spark broadcasts lookups within its threshold; for the others, hot keys are detected and salted. Put expensive
    key computation in `derive` so that hot key detection only repeats it for a sample.
    """
    joined = derive(rows)
    # Keys usually list their lowest-cardinality column first, but a sort-merge join sorts faster with it last.
    join_keys = [
        tuple(name for name in reversed(lookup.columns) if name in joined.columns)
        for lookup in lookups
    ]
    shuffle_keys = [
        key for key, lookup in zip(join_keys, lookups) if not will_broadcast(lookup)
    ]
    salted_keys = dict(
        zip(shuffle_keys, find_hot_keys(rows, *shuffle_keys, derive=derive))
    )
    for key, lookup in zip(join_keys, lookups):
        joined = salted_keys.get(key, JoinKey(key)).join(joined, lookup, spread_by, how)
    return joined


def with_group_total(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    group_col: str,
    spread_by: str,
    num_salts: int = GROUP_SALTS,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Add `output_col` with the aggregate of `value` over each row's group.

    `agg_func` must be `F.sum`, `F.min` or `F.max`. A plain window would process each group in a single task; here
    only a group's partial aggregates, at most one per salt, are combined in one task. Set `num_salts` to 1 to use
    the plain window when the whole input fits in one task. If `hot_hashes` is given, only groups whose `xxhash64`
    is listed are salted.
    """
    group_window = Window.partitionBy(group_col)
    if num_salts == 1 or (hot_hashes is not None and not hot_hashes):
        return rows.withColumn(output_col, agg_func(value).over(group_window))
    is_hot = (
        F.lit(True) if hot_hashes is None else F.xxhash64(group_col).isin(*hot_hashes)
    )
    salted = rows.withColumn(
        SALT, F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts)))
    )
    subtotals = (
        salted.filter(is_hot)
        .groupBy(group_col, SALT)
        .agg(agg_func(value).alias(output_col))
    )
    totals = subtotals.withColumn(
        output_col, agg_func(F.col(output_col)).over(group_window)
    )
    # A join would square Spark's size estimate. Checkpoints preserve it, so each iteration would take longer to plan.
    unioned = salted.unionByName(
        totals.withColumn("_is_total", F.lit(True)), allowMissingColumns=True
    )
    salt_window = Window.partitionBy(group_col, SALT)
    result = unioned.withColumn(
        output_col,
        F.when(is_hot, F.max(output_col).over(salt_window)).otherwise(
            agg_func(value).over(salt_window)
        ),
    )
    return result.filter(F.isnull("_is_total")).select(*rows.columns, output_col)


def with_group_size(
    rows: DataFrame, output_col: str, group_col: str, spread_by: str
) -> DataFrame:
    """Add `output_col` with the row count of each row's group."""
    return with_group_total(rows, output_col, F.sum, F.lit(1), group_col, spread_by)
