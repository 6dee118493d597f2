"""Exact token counts without materializing token ids.

A text's token count is the sum over its pre-tokens, and a corpus has far fewer distinct pre-tokens than occurrences.
So each distinct pre-token in the corpus is tokenized once, its piece count is joined to its frequency in each
document, and the products are summed.

The join is split to handle skew. Common pre-tokens are the hot keys and account for nearly all rows; their piece
counts are broadcast and summed map-side. Only the long tail is shuffled. Common pre-tokens are identified from a
sample, which affects how the work is split but never the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.llm import byte_pairs
from sparklane.llm.frames import (
    ROW_KEY,
    Batches,
    join_on_row_key,
    map_batches,
    row_key,
    text_or_empty,
    with_arrow_columns,
)
from sparklane.llm.words import Words, iter_text_slices, get_vocabulary_path
from sparklane.operators.columns import union_all
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import stage

MAX_COMMON_PRE_TOKENS = 500_000
COMMON_MAX_BYTES = 32
SAMPLE_BYTES = 128 << 20

# Pre-tokenizing a slice takes about 40 times its size in memory.
_SLICE_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    common_pre_tokens: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Add `n_tokens`, the byte-level BPE token count of the full text, with no special tokens added.

    At most `common_pre_tokens` pre-tokens of up to `COMMON_MAX_BYTES` each are broadcast. Each input row is returned
    once, even if its id is null or duplicated. Null or empty text has 0 tokens, and there is no length limit.
    """
    path = tokenizer_file or get_vocabulary_path(byte_pairs.DEFAULT_TOKENIZER_FILE)
    join_key = row_key(text_or_empty())
    texts = docs.select(join_key.alias(ROW_KEY), text_or_empty().alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(
        _build_common_lookup(texts, path, common_pre_tokens)
    )

    # `row_no` is a compact surrogate key for shuffles. It is materialized before use, so retries can't change it.
    numbered = texts.withColumn("row_no", F.monotonically_increasing_id())
    key_type = texts.schema[ROW_KEY].dataType.simpleString()
    schema = f"row_no long, {ROW_KEY} {key_type}, n_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    doc_counts = stage(
        map_batches(numbered, partial(_join_common, path, common), schema)
    )
    common.unpersist()

    rare = doc_counts.select("row_no", F.inline("rare"))
    rare_counts = join_lookups(
        rare,
        _with_piece_counts(rare.select("pre_token").distinct(), path),
        spread_by="row_no",
    )
    subtotals = union_all(
        doc_counts.drop("rare"),
        rare_counts.selectExpr("row_no", "frequency * pieces AS n_tokens"),
    )
    totals = subtotals.groupBy("row_no").agg(F.sum("n_tokens").alias("n_tokens"))
    totals_by_key = (
        doc_counts.select("row_no", ROW_KEY)
        .join(totals, "row_no")
        .drop("row_no")
        .distinct()
    )
    return join_on_row_key(docs, join_key, totals_by_key)


def _build_common_lookup(texts: DataFrame, path: str, limit: int) -> pa.Table:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / total_bytes), seed=0)
    subtotals = map_batches(
        sample, partial(_count_pre_tokens, path), "pre_token string, occurrences long"
    )
    eligible = subtotals.filter(F.octet_length("pre_token") <= COMMON_MAX_BYTES)
    ranked = (
        eligible.groupBy("pre_token")
        .agg(F.sum("occurrences").alias("n"))
        .orderBy(F.desc("n"), "pre_token")
    )
    return _with_piece_counts(
        ranked.limit(limit).select("pre_token").repartition("pre_token"), path
    ).toArrow()


def _with_piece_counts(pre_tokens: DataFrame, path: str) -> DataFrame:
    return with_arrow_columns(
        pre_tokens, partial(_count_pieces, path), F.col("pre_token"), pieces="int"
    )


def _count_pieces(path: str, pre_tokens: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            map(byte_pairs.load(path).piece_count, pre_tokens.to_pylist()), pa.int32()
        )
    ]


def _pre_tokenize(path: str, texts: pa.Array) -> Iterator[Words]:
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        yield Words.of(text_slice, byte_pairs.load(path).pre_token_starts)
    pa.default_memory_pool().release_unused()


def _count_pre_tokens(path: str, batches: Batches) -> Batches:
    for batch in batches:
        for words in _pre_tokenize(path, batch["text"]):
            yield pa.record_batch(
                {"pre_token": words.distinct, "occurrences": np.bincount(words.codes)}
            )


def _join_common(path: str, common: Broadcast, batches: Batches) -> Batches:
    """For each text, yield the token count of its common pre-tokens and the frequencies of its rare ones."""
    for batch in batches:
        start = 0
        for words in _pre_tokenize(path, batch["text"]):
            text_indices, codes, frequencies = words.frequencies()
            piece_counts = _lookup_piece_counts(words.distinct, common.value)[codes]
            n_tokens = np.bincount(
                text_indices, frequencies * piece_counts, words.text_count
            ).astype(np.int64)
            is_rare = piece_counts == 0
            fields = [words.distinct.take(codes[is_rare]), frequencies[is_rare]]
            offsets = np.searchsorted(
                text_indices[is_rare], np.arange(words.text_count + 1)
            ).astype(np.int32)
            rare = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
            )
            keys = batch.slice(start, words.text_count).select(["row_no", ROW_KEY])
            yield keys.append_column("n_tokens", pa.array(n_tokens)).append_column(
                "rare", rare
            )
            start += words.text_count


def _lookup_piece_counts(pre_tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Return each pre-token's piece count, or 0 if it isn't common. The hash table is built from the smaller side."""
    indices = pc.index_in(common["pre_token"], value_set=pre_tokens)
    piece_counts = np.zeros(len(pre_tokens), np.int64)
    piece_counts[indices.drop_null().to_numpy()] = (
        common["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return piece_counts
