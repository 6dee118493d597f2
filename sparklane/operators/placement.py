"""Explicit partition assignment that is preserved through joins and aggregations.

Rows carry their assigned partition in the `PARTITION_ID` column. Joins and aggregations that include it in their keys
don't need to reshuffle those rows, so a large table keeps its partitioning and only the lookup side is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_ID = "_home"


def target_partition_id(num_partitions: int, *keys: Column | str) -> Column:
    """Return the `PARTITION_ID` that `assign_partitions` assigns to a row."""
    return F.pmod(F.hash(*keys), F.lit(num_partitions)).alias(
        PARTITION_ID, metadata={"partitions": num_partitions}
    )


def assign_partitions(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition `df` by `keys` and add the `PARTITION_ID` column. Rows with equal keys are co-located."""
    return repartition_by_id(
        df.select("*", target_partition_id(num_partitions, *keys)), num_partitions
    )


def repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle each row to the partition given by its `PARTITION_ID`."""
    return df.repartitionById(num_partitions, PARTITION_ID)


def partition_key(df: DataFrame) -> list[str]:
    """Return the extra grouping key that avoids a shuffle, or an empty list if `df` has no assigned partitions."""
    return [PARTITION_ID] if PARTITION_ID in df.columns else []


def partition_count(partitioned_df: DataFrame) -> int:
    """Return the partition count recorded in the `PARTITION_ID` column's metadata."""
    return partitioned_df.schema[PARTITION_ID].metadata["partitions"]
