"""Test quality signals against a Python reference and the label model against known accuracies."""

import itertools
import math
import re
from collections import Counter

import pytest

from plaintscope.llm import queries
from plaintscope.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    assess_quality,
    fit_label_model,
    compute_text_signals,
)
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    words,
)


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def test_counts_match_python_reference(spark):
    rows = [
        (1, "a b c d e x a b c d e"),
        (2, "la " * 9),
        (3, "one\n\n \none\none \r\none\n \n<#*$%&|>"),
        (4, f"{generate_text(1, 40)} {generate_text(2, 5)} {generate_text(2, 5)}"),
        (5, f"{generate_text(1, 39)} {generate_text(2, 5)} {generate_text(2, 5)}"),
        (6, f"{generate_text(3, 9)} {generate_text(4, 100_000)} {generate_text(3, 9)}"),
        *make_edge_case_rows(),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = (
        assess_quality(documents(spark, rows))
        .select("doc_id", *columns, "kept")
        .collect()
    )
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_label_model_recovers_accuracies_without_labels():
    on_good = (0.99, 0.95, 0.9, 0.7, 0.98)
    on_junk = (0.8, 0.6, 0.9, 0.5, 0.3)
    coverage = 0.8

    def likelihood(votes, accuracies, label):
        return math.prod(
            (
                1 - coverage
                if vote == ABSTAIN
                else coverage * (accuracy if vote == label else 1 - accuracy)
            )
            for vote, accuracy in zip(votes, accuracies)
        )

    pattern_counts = {
        votes: 1e7
        * (
            0.7 * likelihood(votes, on_good, GOOD)
            + 0.3 * likelihood(votes, on_junk, JUNK)
        )
        for votes in itertools.product((GOOD, ABSTAIN, JUNK), repeat=5)
    }
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.002)
    assert model.on_good + model.on_junk == pytest.approx(on_good + on_junk, abs=0.002)


def test_single_junk_vote_does_not_reject_document(spark):
    clean = [(n, generate_text(n, 80)) for n in range(100)]
    junk = [
        (100 + n, " | ".join(w for w in words(n, 80) if len(w) > 3)) for n in range(15)
    ]
    unterminated = (200, generate_text("unfinished", 80).rstrip("."))
    rows = assess_quality(documents(spark, [*clean, *junk, unterminated])).collect()
    assert {row.doc_id for row in rows if not row.kept} == {
        doc_id for doc_id, _ in junk
    }
    assert JUNK in next(row.votes for row in rows if row.doc_id == 200)


def test_predictions_agree_with_unseen_labels(spark, small_data):
    predictions_df = (
        queries.quality_votes(spark, small_data)
        .filter("NOT base_failed")
        .drop("quality")
    )
    rows = predictions_df.join(
        queries.load(spark, small_data, "labels"), "doc_id"
    ).collect()
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [row.kept == label for row in rows if row.quality == label]
        assert sum(correct) >= min_recall * len(correct)


def test_signals_plan_has_no_python_udfs_or_shuffles(spark, tiny_data, capsys):
    compute_text_signals(queries.load(spark, tiny_data, "documents")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
