"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct words and their prefixes, which approximate stems. Linear weights capture terms that
are toxic on their own, and latent factors capture pairs that are toxic only in combination, such as a slur and the
name of a group. Every term, however rare, is hashed into one of `NUM_HASH_BUCKETS` buckets, each with its own weight
and factors. The model is fitted on a bounded sample of labelled documents; scoring is one pass with no shuffle.
"""

import re
import tempfile
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.llm import factorization
from sparklane.llm.factorization import FactorizationMachine, TrainingConfig
from sparklane.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from sparklane.operators.ordering import number_rows
from sparklane.storage.workspace import stage

MAX_EXAMPLES = 30_000
THRESHOLD = 0.5
STEM_CHARS = 5
NUM_HASH_BUCKETS = 2**20

# A term independent of the label reaches this G statistic with a probability of about 1 in 2,000.
_G_TEST_THRESHOLD = 12.0
_UNINFORMATIVE_TERM_SCALE = 0.1

_WORD_PATTERN = re.compile(r"\w+")
_STEM_SEED = 1
_TEXTS_PER_BATCH = 1024
_FETCHED_TERMS = 2**21


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether the id is in the deterministic 20% holdout set used for evaluation. False for a null id."""
    return F.coalesce(
        F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on the full text of at most `max_examples` documents found in `labels` (`doc_id`, `toxic`).

    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and rows are deduplicated.
    If there are no toxic examples, the model predicts non-toxic for every text.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")))
    )
    matched = stage(
        doc_labels.toDF("doc_id", "toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(matched, "doc_id", max_examples)), "doc_id"
    )
    hashed = with_arrow_columns(
        texts, lambda batch: [_hash_terms(batch)], text_or_empty(), terms="array<int>"
    )
    # Range partitioning collects a sample of the partition key, so keep the terms out of the key.
    partitioned = hashed.drop("text").distinct().repartitionByRange("doc_id")
    examples, size = number_rows(
        partitioned.sortWithinPartitions("doc_id", "terms"), "example_no"
    )
    num_toxic, num_terms = examples.agg(
        F.count_if("toxic"), F.zeroifnull(F.sum(F.size("terms")))
    ).first()

    scales = _compute_weight_scales(examples, size, num_toxic)
    batch_size = max(size * _FETCHED_TERMS // max(num_terms, 1), 1)
    return factorization.fit(
        *_collect_examples(examples, min(size, max_examples), batch_size),
        scales,
        training,
    )


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if `score` >= `THRESHOLD`, else 0.

    Scores depend only on the text. Null or empty text gets the baseline score, and long texts are not truncated.
    Existing `score` and `predicted` columns are overwritten. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_arrow_columns(
        docs, partial(_score_batch, broadcast_model), text_or_empty(), score="double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _collect_examples(
    examples: DataFrame, count: int, batch_size: int
) -> tuple[pa.LargeListArray, np.ndarray]:
    """Collect the terms and labels of the first `count` examples to the driver, `batch_size` rows at a time.

    The number of terms grows with text length, so they are spilled to a memory-mapped temporary file.
    """
    offsets = np.zeros(count + 1, np.int64)
    labels = np.zeros(count, np.float32)
    with tempfile.TemporaryFile() as spill_file:
        for start in range(0, count, batch_size):
            end = min(start + batch_size, count)
            batch = (
                examples.filter(F.col("example_no").between(start, end - 1))
                .toArrow()
                .sort_by("example_no")
            )
            terms = batch["terms"].combine_chunks()
            spill_file.write(terms.flatten().to_numpy())
            offsets[start + 1 : end + 1] = offsets[start] + np.cumsum(
                terms.value_lengths().to_numpy()
            )
            labels[start:end] = batch["toxic"].to_numpy()
        spill_file.flush()
        values = (
            np.memmap(spill_file, np.int32, "r")
            if offsets[-1]
            else np.zeros(0, np.int32)
        )
    return pa.LargeListArray.from_arrays(offsets, values), labels


def _compute_weight_scales(
    examples: DataFrame, size: int, num_toxic: int
) -> np.ndarray:
    """Compute each bucket's weight scale. Buckets passing the G-test use the absolute log ratio of per-class rates."""
    counts = examples.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
    counts = counts.agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    toxic_freq = F.col("in_toxic")
    clean_freq = F.col("in_clean")
    num_clean = size - num_toxic
    cells = _sum_x_log_x(
        toxic_freq,
        clean_freq,
        num_toxic - toxic_freq,
        num_clean - clean_freq,
        F.lit(size),
    )
    marginals = _sum_x_log_x(
        toxic_freq + clean_freq,
        size - toxic_freq - clean_freq,
        F.lit(num_toxic),
        F.lit(num_clean),
    )
    significant = counts.filter(
        (toxic_freq + clean_freq > 1) & (2 * (cells - marginals) > _G_TEST_THRESHOLD)
    )

    smoothing = 1 / max(size, 1)
    log_ratio = F.abs(
        F.log(toxic_freq / max(num_toxic, 1) + smoothing)
        - F.log(clean_freq / max(num_clean, 1) + smoothing)
    )
    term_scales = significant.select("term", log_ratio.alias("scale")).toArrow()
    scales = np.full(NUM_HASH_BUCKETS, _UNINFORMATIVE_TERM_SCALE)
    scales[term_scales["term"].to_numpy()] = term_scales["scale"].to_numpy()
    return scales


def _sum_x_log_x(*counts: Column) -> Column:
    return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    def hash_text(text: str) -> np.ndarray:
        words = set(_WORD_PATTERN.findall(text.lower()))
        stems = {word[:STEM_CHARS] for word in words if len(word) >= STEM_CHARS}
        hashes = [crc32(word.encode()) for word in words] + [
            crc32(stem.encode(), _STEM_SEED) for stem in stems
        ]
        return np.sort(
            np.fromiter({value % NUM_HASH_BUCKETS for value in hashes}, np.int32)
        )

    return pa.array([hash_text(text.as_py()) for text in texts], pa.list_(pa.int32()))


def _score_batch(
    model: Broadcast[FactorizationMachine], texts: pa.Array
) -> list[pa.Array]:
    scores = np.empty(len(texts))
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch_slice = slice(start, start + _TEXTS_PER_BATCH)
        scores[batch_slice] = model.value.probabilities(_hash_terms(texts[batch_slice]))
    return [pa.array(scores)]
