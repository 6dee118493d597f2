"""Labelled sparse training examples. Use `functions.vectors.to_ml_vector` to convert `features` for `pyspark.ml`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.vectors import sparse_vector
from sparklane.operators.clicks.features import FEATURE_KEY, build_sparse_rows
from sparklane.operators.columns import compute_once
from sparklane.operators.ordering import NumberedRows

# Rows with more impressions than this are split into chunks so that different tasks can expand them.
EXAMPLES_PER_CHUNK = 1000


def build_weighted_examples(sparse_df: DataFrame, vector_size: int) -> DataFrame:
    """Build one example per `build_sparse_rows` row and observed `label`, with the impression count as `weight`."""
    labels = F.expr(
        "inline(array(struct(0D AS label, negatives AS weight), struct(1D AS label, positives AS weight)))"
    )
    vectors = compute_once(sparse_df, features=_feature_vector(vector_size))
    return vectors.select("row_id", labels, "features").filter("weight > 0")


def build_expanded_examples(
    feature_rows: DataFrame, dictionary: NumberedRows
) -> DataFrame:
    """Build one example per impression of each usable feature row, numbered by `example_no` with negatives first."""
    chunk_starts_sql = (
        f"explode(sequence(0L, impression - 1, {EXAMPLES_PER_CHUNK})) AS first_no"
    )
    chunks = feature_rows.filter("usable").selectExpr("*", chunk_starts_sql)
    sparse_df = build_sparse_rows(
        chunks,
        dictionary.rows.select(*FEATURE_KEY, "feature_id"),
        "first_no",
        "impression",
        "negatives",
    )
    vectors = compute_once(
        sparse_df,
        feature_count=F.size("entries"),
        amount_sum=F.aggregate(
            "entries.amount", F.lit(0), lambda total, amount: total + amount
        ),
        features=_feature_vector(dictionary.total + 1),
    )
    example_numbers_sql = f"explode(sequence(first_no, least(first_no + {EXAMPLES_PER_CHUNK}, impression) - 1)) AS number"
    return vectors.selectExpr("*", example_numbers_sql).selectExpr(
        "row_id",
        "int(number) AS example_no",
        "int(number >= negatives) AS label",
        "feature_count",
        "amount_sum",
        "features",
    )


def _feature_vector(vector_size: int) -> Column:
    return sparse_vector(
        vector_size, F.col("entries.feature_id"), F.col("entries.amount")
    )
