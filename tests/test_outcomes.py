"""Tests for case-mix adjustment and relief rate bounds against hand-calculated values."""

import pytest

from plaintscope.model import outcomes
from tests.builders import EXPLANATION, OPEN, RELIEF, make_input_df, make_complaint_rows
from tests.comparing import as_tuples


def closed(company, issue, relief_count, explanation_count):
    fields = {"company": company, "issue": issue}
    return [
        (relief_count, {**fields, "company_response": RELIEF}),
        (explanation_count, {**fields, "company_response": EXPLANATION}),
    ]


def test_relief_index_is_one_when_case_mix_explains_relief_rate(spark):
    groups = [
        *closed("Mostly fees", "Fees", 30, 10),
        *closed("Mostly fees", None, 1, 3),
        *closed("Few fees", "Fees", 3, 1),
        *closed("Few fees", None, 10, 30),
        *closed("Generous", "Rates", 16, 0),
        *closed("Strict", "Rates", 0, 16),
    ]
    adjusted_df = outcomes.compute_case_mix_relief(
        make_input_df(spark, "complaints", make_complaint_rows(groups)), 1
    )
    metrics_by_company = {
        row.company: (row.relief_index, row.z_score) for row in adjusted_df.collect()
    }
    assert metrics_by_company == {
        "Mostly fees": pytest.approx((1, 0)),
        "Few fees": pytest.approx((1, 0)),
        "Generous": pytest.approx((2, 4)),
        "Strict": pytest.approx((0, -4)),
    }


def test_final_relief_rate_bounds_account_for_open_complaints(spark):
    groups = [*closed("Acme", None, 1, 3), (4, {"company_response": OPEN}), (9, {})]
    maturity_df = outcomes.compute_outcome_maturity(
        make_input_df(spark, "complaints", make_complaint_rows(groups))
    )
    assert as_tuples(maturity_df) == [("2025-06", "Card", 4, 4, 25.0, 12.5, 62.5)]
