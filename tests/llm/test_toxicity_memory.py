"""Test the memory usage of the toxicity model. All texts and labels are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from sparklane.llm import factorization, toxicity
from sparklane.llm.factorization import TrainingConfig
from tests.llm.corpus import documents, generate_text


def test_collects_training_sample_in_batches_without_changing_model(spark, monkeypatch):
    docs_df = documents(
        spark,
        [(n, generate_text(60, n) + " blockhead" * (n % 4 == 0)) for n in range(80)],
    )
    labels_df = spark.range(80).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    baseline_model = toxicity.train(
        docs_df, labels_df, training=TrainingConfig(steps=5)
    )
    collected_tables = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(toxicity, "_FETCHED_TERMS", 1000, raising=False)
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    batched_model = toxicity.train(docs_df, labels_df, training=TrainingConfig(steps=5))
    batch_sizes = [
        len(table) for table in collected_tables if "terms" in table.column_names
    ]
    assert sum(batch_sizes) == 80 and max(batch_sizes) <= 40
    assert np.array_equal(
        batched_model.weights, baseline_model.weights
    ) and np.array_equal(batched_model.factors, baseline_model.factors)


def test_optimiser_allocates_no_state_for_unused_features():
    examples = pa.array([[1, 7], [7, 900_000]], pa.list_(pa.int32()))
    scales = np.ones(toxicity.NUM_HASH_BUCKETS)
    tracemalloc.start()
    try:
        model = factorization.fit(
            examples, np.array([0.0, 1.0]), scales, TrainingConfig(steps=5)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.weights[1] < 0 < model.weights[900_000]
    assert peak_bytes < 2 * (model.weights.nbytes + model.factors.nbytes)
