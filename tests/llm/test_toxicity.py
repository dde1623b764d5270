"""Test the factorization machine's gradients, feature interactions and held-out accuracy."""

import random

import numpy as np
import pytest

from plaintscope.llm import queries
from plaintscope.llm.factorization import FactorizationMachine, SparseFeatures
from plaintscope.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.samples import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 4, (4, 3)))
    )
    features = SparseFeatures(np.array([0, 1, 3, 2, 3]), np.array([3, 0, 2]))
    labels = np.array([1, 0, 0])

    def loss():
        return -np.log(abs(1 - labels - model.probabilities(features))).sum()

    parameters = [model.bias, model.weights, model.factors]
    for values, gradient in zip(parameters, model.gradients(features, labels)):
        for index in np.ndindex(values.shape):
            loss_before = loss()
            values[index] += 1e-7
            assert (loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_interactions_that_linear_model_cannot_express(spark):
    # The words are synthetic. Each remark is toxic for only one of the two groups.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1500):
        remark = rng.choice(["snarf", "glorp"])
        group = rng.choice(["zorbs", "quibs"])
        has_mention = doc_id % 2 == 0
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 20) + f" {remark} those {group}" * has_mention,
            )
        )
        labels.append(
            (doc_id, int(has_mention and (remark == "snarf") == (group == "zorbs")))
        )
    docs_df = documents(spark, rows)
    train_labels_df = spark.createDataFrame(labels[:1000], LABELS_SCHEMA)

    def accuracy(rank):
        model = fit_toxicity(docs_df, train_labels_df, TrainingConfig(rank=rank))
        scored = score_toxicity(
            docs_df.filter("doc_id >= 1000 AND doc_id % 2 = 0"), model
        ).collect()
        return np.mean([(row.score >= 0.5) == labels[row.doc_id][1] for row in scored])

    assert accuracy(8) > 0.99 and accuracy(0) < 0.8


def test_learns_interaction_for_term_with_no_marginal_effect(spark):
    # The remarks are synthetic. "zorbs" appears in exactly half of the texts in each class.
    remarks = [
        ("snarf zorbs", 1),
        ("glorp", 1),
        ("snarf", 0),
        ("zorbs", 0),
        ("zorbs", 0),
        ("", 0),
    ]
    rows = [(n, f"{generate_text(n, 20)} {remarks[n % 6][0]}") for n in range(1500)]
    labels_df = spark.createDataFrame(
        [(n, remarks[n % 6][1]) for n in range(1200)], LABELS_SCHEMA
    )
    docs_df = documents(spark, rows)
    scored = score_toxicity(
        docs_df.filter("doc_id >= 1200"), fit_toxicity(docs_df, labels_df)
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == remarks[row.doc_id % 6][1] for row in scored])
        > 0.99
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, generate_text(n, 20) + " snarf" * (n % 4 == 0)) for n in range(200)]
    rows += [(500, generate_text("long", 200_000) + " snarf"), *make_edge_case_rows()]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(None, 1), (1, None), (0, 0), (9001, 0), (9004, 0), (777, 1)]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingConfig(max_rows=150),
    )
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        *range(0, 200, 4),
        500,
    }


def test_held_out_accuracy(spark, small_data):
    scored_df = queries.toxicity(spark, small_data).filter("held_out")
    rows = scored_df.join(queries.load(spark, small_data, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.6
