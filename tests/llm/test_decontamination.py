"""Tests for detecting copied or re-parameterised benchmark items. All questions are synthetic."""

import pyarrow as pa
import pytest

from plaintscope.llm import queries
from plaintscope.llm.decontamination import flag_contaminated
from plaintscope.llm.terms import split_terms
from tests.llm.samples import documents, make_edge_case_rows, generate_text

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to work. If {5} walks there and back "
    "each day, how much farther does {6} walk than {7}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ana", 3, 5, "miles", "Tom", "Tom", "Ana"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "which planet has the tallest volcano"),
]
BENCHMARK_ITEMS += [
    (3, "of the"),
    (4, None),
    (5, ""),
    (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "shouted": (
        ORIGINAL_QUESTION.upper().replace(",", " —").replace(" ", "\n"),
        [1],
        False,
    ),
    "excerpt": (" ".join(ORIGINAL_QUESTION.split()[4:20]), [1], False),
    "refilled": (
        QUESTION_TEMPLATE.format("Li", "Omar", "2.5", "ten", "km", "Li", "Li", "Omar"),
        [1],
        True,
    ),
    "inconsistent": (
        QUESTION_TEMPLATE.format("Li", "Omar", 2, 9, "km", "Eve", "Bo", "Kim"),
        [],
        False,
    ),
    "short item": ("Which planet has the tallest volcano?", [2], False),
    "a few words": ("walks there and back each day, how much farther", [], False),
    "other numbers": (" ".join(map(str, range(50, 70))), [], False),
    "clean": ("", [], False),
}


@pytest.fixture(scope="module")
def flagged(spark):
    texts = [
        f"{generate_text(name, 60)} {case[0]} {generate_text(name * 2, 60)}"
        for name, case in CASES.items()
    ]
    rows = [
        *enumerate(texts),
        (100, f"{generate_text('long', 200_000)} {ORIGINAL_QUESTION}"),
        *make_edge_case_rows(),
    ]
    rows += [
        (None, ORIGINAL_QUESTION),
        (101, ORIGINAL_QUESTION),
        (101, ORIGINAL_QUESTION),
    ]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    results = (
        flag_contaminated(documents(spark, rows), benchmark_df).drop("text").collect()
    )
    assert len(results) == len(rows)
    return results


@pytest.mark.parametrize("doc_id, name", list(enumerate(CASES)))
def test_contamination_flags_match_expected(flagged, doc_id, name):
    _, item_ids, reparameterised = CASES[name]
    (row,) = (row for row in flagged if row.doc_id == doc_id)
    assert (row.item_ids, row.reparameterised) == (item_ids, reparameterised)
    assert row.contaminated == bool(item_ids)


def test_edge_case_rows_are_checked_independently_on_full_text(flagged):
    flagged_ids = [
        row.doc_id
        for row in flagged
        if row.contaminated and row.doc_id not in range(100)
    ]
    assert sorted(flagged_ids, key=str) == [100, 101, 101, None]


def test_flags_documents_containing_benchmark_items(spark, small_data):
    items = [row.text for row in queries.load(spark, small_data, "benchmark").collect()]
    docs = queries.load(spark, small_data, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged = (
        queries.decontamination(spark, small_data).filter("contaminated").collect()
    )
    # Allow extra matches: near-duplicates of these documents may contain a slightly modified item.
    assert expected_ids <= {row.doc_id for row in flagged} and len(
        flagged
    ) <= 1.15 * len(expected_ids)


def test_split_terms_handles_numbers_unicode_and_nulls():
    terms = split_terms(pa.array(["It’s 1,250.5km, naïve—5.", None, "梦の中。🙂x"]))
    tokens = terms.distinct.take(terms.numbers).to_pylist()
    assert tokens == [
        "It",
        "s",
        "1,250.5",
        "km",
        "naïve",
        "5",
        "梦",
        "の",
        "中",
        "🙂",
        "x",
    ]
    assert terms.bounds.tolist() == [0, 6, 6, 11]
