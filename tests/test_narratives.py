"""Tests for product classification, using synthetic complaint narratives."""

from collections import Counter, defaultdict
from math import log

import pytest

from plaintscope.model.narratives import classify_narratives
from plaintscope.queries import relief as queries
from tests.builders import complaint, make_input_df, read_input
from tests.comparing import as_tuples, sample_key

HOLDOUT_IDS = [i for i in range(100) if sample_key(i) % 5 == 0]
TRAINING_IDS = [i for i in range(100) if sample_key(i) % 5]


def fit_reference_naive_bayes(training_rows):
    word_counts = defaultdict(Counter)
    class_counts = Counter(row["product"] for row in training_rows)
    for row in training_rows:
        word_counts[row["product"]].update(row["narrative"].lower().split())
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        product: counts.total() + len(vocabulary)
        for product, counts in word_counts.items()
    }

    def predict(narrative):
        known_words = [word for word in narrative.lower().split() if word in vocabulary]

        def joint_log_likelihood(product):
            likelihoods = (
                (word_counts[product][word] + 1) / smoothed_totals[product]
                for word in known_words
            )
            return log(class_counts[product]) + sum(map(log, likelihoods))

        return max(sorted(class_counts), key=joint_log_likelihood)

    return predict


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_holdout_accuracy_matches_reference_naive_bayes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    if data == "odd_data":
        request.getfixturevalue("as_if_large")
    splits = defaultdict(list)
    for row in read_input(data_dir, "complaints"):
        if (row["narrative"] or "").split():
            splits[sample_key(row["complaint_id"]) % 5 == 0].append(row)
    predict = fit_reference_naive_bayes(splits[False])
    reference_correct = sum(
        predict(row["narrative"]) == row["product"] for row in splits[True]
    )

    predictions = as_tuples(queries.route_by_narrative(spark, data_dir))
    holdout_rows = [(row["complaint_id"], row["product"]) for row in splits[True]]
    assert sorted(row[:2] for row in predictions) == sorted(holdout_rows)
    assert sum(
        row[1] == row[2] for row in predictions
    ) >= reference_correct - 0.01 * len(predictions)
    assert all(0 < row[3] <= 1 for row in predictions)


def route(spark, training_examples, holdout_texts):
    examples_with_ids = zip(TRAINING_IDS, training_examples)
    rows = [
        complaint(i, narrative=text, product=product)
        for i, (text, product) in examples_with_ids
    ]
    rows += [
        complaint(i, narrative=text) for i, text in zip(HOLDOUT_IDS, holdout_texts)
    ]
    predictions_df = classify_narratives(
        make_input_df(spark, "complaints", rows)
    ).orderBy("complaint_id")
    return as_tuples(predictions_df.select("predicted_product", "confidence"))


def test_classifier_ignores_case_whitespace_and_unknown_words_without_truncating(spark):
    training_examples = [
        ("late card fee", "Card"),
        ("card lost", "Card"),
        ("loan rate", ""),
    ]
    holdout_texts = [
        "loan rate",
        " LOAN\xa0\n Rate",
        "unheard " * 20_000 + "loan rate",
        "unheard",
        " ",
    ]
    baseline, *variants, out_of_vocabulary = route(
        spark, training_examples, holdout_texts
    )
    assert baseline[0] == "" and variants == [baseline, baseline]
    assert out_of_vocabulary[0] == "Card"


def test_classifier_handles_single_class_and_empty_training_sets(spark):
    assert route(spark, [("fee", "Card")], ["rate"]) == [("Card", 1.0)]
    assert route(spark, [], ["rate"]) == [(None, None)]


def test_classifier_supports_high_product_cardinality(spark):
    rows = [
        complaint(i, product=f"P{i % 1500}", narrative=f"the w{i % 1500} " * 2)
        for i in range(9000)
    ]
    training_products = {
        row["product"] for row in rows if sample_key(row["complaint_id"]) % 5
    }
    predictions = classify_narratives(
        make_input_df(spark, "complaints", rows)
    ).collect()
    assert len(predictions) == sum(sample_key(i) % 5 == 0 for i in range(9000))
    assert all(
        row.predicted_product == row.product
        for row in predictions
        if row.product in training_products
    )
