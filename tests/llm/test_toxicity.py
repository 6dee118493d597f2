"""Test toxicity classifier accuracy on held-out labels. All insults and targeted groups are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sparklane.llm import queries, toxicity
from sparklane.llm.factorization import FactorizationMachine, TrainingConfig
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 5, (5, 3))]
    feature_matrix = rng.integers(2, size=(9, 5))
    labels = rng.integers(2, size=9)
    examples = pa.array([np.flatnonzero(row) for row in feature_matrix])

    def compute_loss():
        return -np.log(
            abs(1 - labels - FactorizationMachine(*parameters).probabilities(examples))
        ).mean()

    for parameter, gradient in zip(
        parameters, FactorizationMachine(*parameters).gradients(examples, labels)
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=parameter.shape)
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_learns_pairwise_interactions_that_linear_model_misses(spark):
    # Each word is equally frequent in toxic and non-toxic texts, so only word pairs predict the label.
    pair_labels = {
        "rotten zorblings": 1,
        "rotten apples": 0,
        "crush apples": 1,
        "crush zorblings": 0,
    }
    rng = Random(0)
    filler = generate_text(40, 0).split()
    phrases = rng.choices(list(pair_labels), k=1000)
    docs_df = documents(
        spark,
        [
            (n, " ".join([phrase, *rng.sample(filler, 8)]))
            for n, phrase in enumerate(phrases)
        ],
    )
    labels_df = make_dataframe(
        spark,
        [(n, pair_labels[phrase]) for n, phrase in enumerate(phrases[:800])],
        LABEL_SCHEMA,
    )

    def evaluate_accuracy(config):
        scored_df = toxicity.score(
            docs_df.filter("doc_id >= 800"),
            toxicity.train(docs_df, labels_df, training=config),
        )
        return np.mean(
            [
                predicted == pair_labels[phrases[n]]
                for n, predicted in collect_sorted_rows(
                    scored_df, "doc_id", "predicted"
                )
            ]
        )

    assert (
        evaluate_accuracy(TrainingConfig()) >= 0.97
        and evaluate_accuracy(TrainingConfig(factors=0)) <= 0.8
    )


def test_learns_interactions_outside_top_1000_words(spark):
    # Each paired word occurs in 2% of texts, with toxicity at the base rate. Each filler word occurs in over 3%.
    pair_labels = {"vile zorb": 1, "vile figs": 0, "mash figs": 1, "mash zorb": 0}
    rng = Random(0)
    filler = [str(number) for number in range(1100)]
    examples = list(pair_labels.items()) * 30
    examples += [
        (" ".join([("kind", "dolt")[n % 2], *rng.sample(filler, 40)]), n % 2)
        for n in range(2880)
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    model = toxicity.train(
        docs_df,
        make_dataframe(
            spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
        ),
    )
    assert (
        dict(
            collect_sorted_rows(
                toxicity.score(documents(spark, enumerate(pair_labels)), model),
                "text",
                "predicted",
            )
        )
        == pair_labels
    )


def test_edge_case_rows_and_labels(spark):
    rows = [
        (100 + n, generate_text(40, n) + " Blockhead!" * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(200)] + [
        (100, 0),
        (101, None),
        (None, 1),
        (-5, 1),
        (0, 0),
    ]
    rows += [*make_edge_case_rows(), (99, generate_text(50_000, 7) + " blockhead")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = toxicity.score(
        docs_df,
        toxicity.train(
            docs_df, make_dataframe(spark, labels, LABEL_SCHEMA), max_examples=150
        ),
    )
    expected = [
        (doc_id, int("blockhead" in (text or "").lower()), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id", "predicted", "toxic"
    ) == sort_rows(expected)


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows()[:8])
    model = toxicity.train(docs_df, make_dataframe(spark, labels, LABEL_SCHEMA))
    assert (
        collect_sorted_rows(toxicity.score(docs_df, model), "predicted") == [(0,)] * 8
    )
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_query_meets_precision_and_recall_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(
        collect_sorted_rows(
            read_sample_table(spark, data_dir, "labels"), "doc_id", "toxic"
        )
    )
    rows = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    assert len(rows) == read_sample_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.5)
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.85
        and true_positives / (true_positives + false_positives) >= 0.95
    )
