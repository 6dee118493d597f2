"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

The packing plan is built from a histogram of piece lengths (see `packing_plan`) and assigns a list of slots to each
length. Pieces are ranked within their length, and the piece with rank n fills slot n. This packs the corpus globally
while collecting only the histogram to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklane.llm import byte_pairs
from sparklane.llm.frames import Batches, create_literal_df, map_batches, text_or_empty
from sparklane.llm.packing_plan import PackingPlan, plan_sequences
from sparklane.llm.words import get_vocabulary_path
from sparklane.storage.workspace import stage

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_PIECES_PER_BATCH = 1024
_PIECE_FIELDS = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `sequence_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Only a document's first piece can be shorter than a sequence. Null or empty text produces one piece
    containing only `end_id`. Each input row is split independently, even if its ID is null or duplicated, with no
    limit on the number of pieces. Other columns are ignored, and empty input returns no rows.
    """
    tokenize = partial(
        _tokenize_and_split_batches,
        tokenizer_file or get_vocabulary_path(byte_pairs.DEFAULT_TOKENIZER_FILE),
        sequence_length,
        end_id,
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    id_type = texts_df.schema[0].dataType.simpleString()
    return map_batches(
        texts_df,
        tokenize,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in it, both contiguous from 0.

    Other columns pass through. Duplicate rows get separate slots, and empty input returns no rows. Pieces with a null
    or non-positive length are dropped. Raises ValueError if a piece is longer than `sequence_length`.
    """
    row_struct = F.struct("*").alias("row")
    non_empty_df = pieces_df.drop("sequence_id", "offset").filter("length > 0")
    staged_df = stage(
        non_empty_df.select(F.col("length").cast("long").alias("length"), row_struct)
    )
    length_counts = dict(staged_df.groupBy("length").count().collect())
    placements_df = create_literal_df(
        pieces_df.sparkSession,
        _iter_placements(plan_sequences(length_counts, sequence_length)),
        _PLACEMENT_SCHEMA,
    )

    joined_df = _rank_by_length(staged_df, length_counts).join(
        F.broadcast(placements_df), "length"
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `length`, `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    piece_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return sequences_df.select("sequence_id", "length", token_ids, *piece_cols)


def _rank_by_length(staged_df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank each length's n pieces from 0, salting into sqrt(n) buckets to keep window partitions near sqrt(n) rows."""
    bucket_counts = ((length, isqrt(count)) for length, count in length_counts.items())
    bucket_counts_df = F.broadcast(
        create_literal_df(
            staged_df.sparkSession, bucket_counts, "length long, groups long"
        )
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), "groups")
    salted_df = staged_df.join(bucket_counts_df, "length").withColumn("group", salt)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    bucket_offsets_df = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", bucket_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "group").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_bucket).join(
        bucket_offsets_df, ["length", "group"]
    )
    return ranked_df.selectExpr("length", "row", "before + within AS rank")


def _iter_placements(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLACEMENT_SCHEMA` row per length in each layout. The row count is at most the sequence length squared."""
    next_rank, next_sequence = Counter(), 0
    for layout, n_sequences in plan.items():
        offset = 0
        for length, copies in layout:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences, copies, next_sequence, offset
            next_rank[length] += copies * n_sequences
            offset += copies * length
        next_sequence += n_sequences


def _tokenize_and_split_batches(
    path: str, sequence_length: int, end_id: int, batches: Batches
) -> Batches:
    def iter_pieces(texts: pa.Array) -> Iterator[tuple[int, tuple]]:
        for row_idx, text in enumerate(texts):
            token_ids = np.append(
                byte_pairs.load(path).ids(text.as_py()), np.uint32(end_id)
            ).astype("<u4", copy=False)
            ends = range(len(token_ids), 0, -sequence_length)
            for piece_idx, (start, end) in enumerate(pairwise([0, *reversed(ends)])):
                yield row_idx, (
                    piece_idx,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )

    for batch in batches:
        for chunk in batched(iter_pieces(batch["text"]), _PIECES_PER_BATCH):
            row_indices, pieces = zip(*chunk)
            piece_batch = pa.RecordBatch.from_struct_array(
                pa.array(pieces, _PIECE_FIELDS)
            )
            yield piece_batch.add_column(
                0, "doc_id", batch.column(0).take(pa.array(row_indices))
            )
