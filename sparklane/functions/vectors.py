"""Build sparse vectors of any size and convert them to `pyspark.ml` vectors, entirely within the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPARSE_VECTOR = "struct<size: bigint, indices: array<bigint>, values: array<double>>"
MAX_ML_VECTOR_SIZE = 2**31 - 1

# Value of the `type` field that marks a serialized `pyspark.ml` vector as sparse.
_SPARSE_TYPE_ID = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a `SPARSE_VECTOR` with `values` at `indices`, which must be in ascending order."""
    return F.struct(F.lit(size), indices, values).cast(SPARSE_VECTOR)


def to_ml_vector(vector: Column) -> Column:
    """Convert a `SPARSE_VECTOR` to a `pyspark.ml` vector. Fails the job if the size exceeds `MAX_ML_VECTOR_SIZE`."""
    size_error = F.raise_error(
        f"pyspark.ml has no vectors longer than {MAX_ML_VECTOR_SIZE}"
    )
    size = F.when(vector["size"] > MAX_ML_VECTOR_SIZE, size_error).otherwise(
        vector["size"]
    )
    fields = vector.withField("size", size).withField("type", F.lit(_SPARSE_TYPE_ID))
    # A struct can't be cast to VectorUDT, so round-trip its fields through JSON instead.
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
