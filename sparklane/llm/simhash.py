"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If the 64 bits are split into `distance + m` blocks, two fingerprints that differ in at most `distance` bits agree on
at least `m` whole blocks. Each combination of `m` blocks is a blocking key. Distinct fingerprints are bucketed by
these keys, and the Hamming distance is verified within each bucket. A bucket emits only enough edges to keep its
matching members connected, rather than all pairs. Oversized buckets are split by applying the same principle to the
bits in which their members differ, so no match is lost.
"""

from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparklane.llm.components import find_connected_components, union_components
from sparklane.llm.frames import (
    ROW_KEY,
    Batches,
    join_on_row_key,
    map_batches,
    row_key,
    text_or_empty,
    temp_column_name,
    with_arrow_columns,
)
from sparklane.llm.words import iter_row_ranges
from sparklane.operators.columns import union_all
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import store_with_metrics, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_BUCKET_SIZE = 2048

# Three of six blocks give 20 keys of about 32 bits, so random collisions won't fill a bucket even with billions of
# fingerprints.
KEY_BLOCKS = 3

_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15
_MEMBERS_PER_BATCH = 1 << 14


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Edges connect fingerprints that differ in at most `max_distance` bits. Null, empty and blank texts have fingerprint
    0, which is matched like any other. Each input row is returned once. Rows with null ids are matched too, but
    `component_id` is null only if the component has no other id. `max_bucket_size` bounds the comparisons per task and
    doesn't affect the result. Long texts are not truncated, output columns overwrite input columns of the same name,
    and empty input returns no rows.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    return join_on_row_key(
        docs,
        row_key(text_or_empty()),
        members_df.selectExpr(ROW_KEY, "fingerprint", "first.doc_id AS component_id"),
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving the input columns.

    Exactly one row is kept per component, even if rows are duplicated or all of its ids are null. All blank texts
    belong to one component.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, MAX_BUCKET_SIZE)
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    canonical_keys_df = members_df.filter(F.col(ROW_KEY) == F.col("first")).select(
        F.col(ROW_KEY).alias(key_col)
    )
    # Use exactly the same join key type on both sides so the window reuses the join's shuffle of the texts.
    canonical_df = docs.withColumn(
        key_col,
        row_key(text_or_empty()).cast(canonical_keys_df.schema[key_col].dataType),
    ).join(canonical_keys_df, key_col)
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    return (
        canonical_df.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash `fingerprint`, a bigint with the bits that are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than `shingle_words`
    words forms a single shingle. Every occurrence of a repeated shingle is counted.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_batch_fingerprints, shingle_words),
        text_or_empty().cast("binary"),
        fingerprint="long",
    )


def build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (`src`, `dst`) edges between distinct fingerprints.

    The edges produce the same connected components as linking every pair within `max_distance` bits.
    """
    block_count = max_distance + KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, block_count))
        for start in range(block_count)
    ]
    masks = np.array(
        [sum(key_blocks) for key_blocks in combinations(blocks, KEY_BLOCKS)], np.uint64
    ).view(np.int64)
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).alias("bucket"), F.lit(masks).alias("masks")
    )
    # A bucket whose members vary in at most `max_distance` bit positions can't be split further.
    size_limit = max(max_bucket_size, 1 << max_distance)
    edge_dfs = []
    while True:
        bucketed_df = _assign_buckets(pending_df)
        differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("size"), differing_bits.alias("differing")
        )
        candidate_buckets_df, metrics = store_with_metrics(
            stage, bucket_stats_df.filter("size > 1"), size=F.max("size")
        )
        joined_df = join_lookups(
            bucketed_df, candidate_buckets_df, spread_by="fingerprint"
        )
        buckets = joined_df.filter(F.col("size") <= size_limit).groupBy("bucket")
        members_df = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            map_batches(
                members_df,
                partial(_verify_candidates, max_distance),
                "src long, dst long",
            )
        )
        if (metrics.size or 0) <= size_limit:
            return union_all(*edge_dfs)
        split_masks = _split_bits(F.col("differing"), max_distance + 1).alias("masks")
        pending_df = stage(
            joined_df.filter(F.col("size") > size_limit).select(
                "fingerprint", "bucket", split_masks
            )
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct row's key, its `fingerprint`, and the key of its component's canonical row (`first`)."""
    texts_df = docs.select(row_key(text_or_empty()).alias(ROW_KEY), "text")
    fingerprints_df = stage(
        with_fingerprints(texts_df, shingle_words).drop("text").distinct()
    )
    roots_df = find_connected_components(
        build_similarity_edges(
            stage(fingerprints_df.select("fingerprint").distinct()),
            max_distance,
            max_bucket_size,
        )
    )
    members_df = join_lookups(
        fingerprints_df,
        roots_df.toDF("fingerprint", "root"),
        spread_by=ROW_KEY,
        how="left",
    )
    members_df = stage(members_df.withColumn("root", F.coalesce("root", "fingerprint")))
    nulls_last_key = F.struct(F.isnull(f"{ROW_KEY}.doc_id"), ROW_KEY)
    canonical_keys_df = members_df.groupBy("root").agg(
        F.min(nulls_last_key)[ROW_KEY].alias("first")
    )
    return join_lookups(members_df, canonical_keys_df, spread_by=ROW_KEY)


def _assign_buckets(pending_df: DataFrame) -> DataFrame:
    """Hash each fingerprint into one bucket per mask. Hash collisions only cause extra comparisons."""
    exploded_df = pending_df.select(
        "fingerprint", "bucket", F.explode("masks").alias("mask")
    )
    return exploded_df.selectExpr(
        "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
    )


def _split_bits(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across `num_masks` masks."""
    bit_values = F.lit(
        (np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)).view(np.int64)
    )
    set_bits = F.filter(bit_values, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_idx: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_idx)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks)))


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Compare all pairs within each bucket, and emit edges linking members to the smallest in their component."""
    for batch in batches:
        for start, end in iter_row_ranges(
            batch["members"].offsets.to_numpy(), _MEMBERS_PER_BATCH
        ):
            buckets = batch["members"][start:end]
            members = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            unique_members, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(unique_members))
            bucket_ends = np.repeat(sizes.cumsum(), sizes)
            indices = np.arange(len(members))
            bits = members.view(np.uint64)
            for offset in range(1, sizes.max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + offset])
                    <= max_distance
                ]
                union_components(roots, node_ids[matches], node_ids[matches + offset])
            non_roots = np.flatnonzero(roots != np.arange(len(unique_members)))
            yield pa.record_batch(
                {
                    "src": unique_members[roots[non_roots]],
                    "dst": unique_members[non_roots],
                }
            )


def _compute_batch_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
