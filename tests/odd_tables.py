"""Generate small input tables with edge-case values, hot keys and ties.

All data, including the deliberately corrupted text, is synthetic test data.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from plaintscope.schema import EXPORT_FIELDS, EXPORT_NAMES
from tests.builders import (
    EXPLANATION,
    OPEN,
    RELIEF,
    archive,
    make_timestamp,
    write_input,
    zipped,
)

LATEST_DATE = date(2025, 6, 30)

# U+FF21 sorts before the emoji by code point, but after it by UTF-16 code unit.
_WIDE_CHARACTERS = ["\uff21", "\U0001f4b3"]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "N/A",
    "None",
    'Say "no", twice',
    "a\\",
    "x\r\ny",
    *_WIDE_CHARACTERS,
    "#1",
]
_PRODUCTS = (
    ["Card"] * 12 + ["Home  loan\tfor first buyers"] * 8 + ["card", *_EDGE_CASE_STRINGS]
)
_ISSUES = (
    ["Fees"] * 9
    + [None] * 9
    + ["\U0001f4b3" * 40] * 9
    + ["infrequent", *_EDGE_CASE_STRINGS]
)
_COMPANIES = (
    ["Acme"] * 14 + ["ACME, Inc."] * 6 + [""] * 3 + [*_EDGE_CASE_STRINGS, *"BCDEFGHIJ"]
)
_STATES = ["BF", "BF", "BG", "bf", "", None, "OUTER REEF"]
_TIMELY_RESPONSE_VALUES = ["Yes"] * 30 + [
    "YES",
    "yEs",
    " Yes",
    "No",
    "no\xa0",
    "",
    None,
    "ye\u017f",
]
_CLOSED_RESPONSES = [EXPLANATION, RELIEF, "Closed with non-monetary relief"]
_RESPONSES = [*_CLOSED_RESPONSES, OPEN, "Closed with relief", None]
_NON_BLANK_NARRATIVES = [
    "late\xa0fee\x1cagain",
    '"fee",\r\n\\ \u200b',
    " \xdcBER  Loan\n",
]
_NARRATIVES = [None, None, "", " \t", *_NON_BLANK_NARRATIVES]
_BAD_IDS = ["{}.5", "ref-{}", "{}" + "0" * 19]
_RAW_IDS = ["{}", "{}", "{}", "{}", "{}.0", " {} ", "+00{}", "{}0e-1", *_BAD_IDS]
_RAW_DATES = ["%Y-%m-%d"] * 9 + [
    "%m/%d/%Y",
    " %Y-%m-%dT23:59:59 ",
    "%Y-02-30",
    "%d.%m.%Y",
    "NaN",
]


def _make_complaint(rng: random.Random, complaint_id: int | None) -> dict:
    date_received = LATEST_DATE - timedelta(
        days=rng.choice([rng.randrange(200), rng.randrange(620)])
    )
    product = rng.choice(_PRODUCTS)
    typical_response = RELIEF if product == "Card" else EXPLANATION
    delay = rng.choice([None, -3, -1, 0, 0, 1, 2, 40])
    return {
        "complaint_id": complaint_id,
        "date_received": date_received,
        "product": product,
        "sub_product": rng.choice([None, "Gold", "Basic"]),
        "issue": rng.choice(_ISSUES),
        "sub_issue": None,
        "narrative": rng.choice(_NARRATIVES),
        "company_public_response": rng.choice([None, " padded ", "NA"]),
        "company": rng.choice([*_COMPANIES, f"Rare {rng.randrange(40)}"]),
        "state": rng.choice(_STATES),
        "zip_code": rng.choice([None, "", "012XX", f"{rng.randrange(300):05d}"]),
        "tags": rng.choice([None, None, "Older, Veteran", "null"]),
        "consumer_consent": rng.choice([None, "Given"]),
        "submitted_via": "Web",
        "date_sent_to_company": (
            None if delay is None else date_received + timedelta(days=delay)
        ),
        "company_response": rng.choice([typical_response] * 5 + _RESPONSES),
        "timely_response": rng.choice(_TIMELY_RESPONSE_VALUES),
        "consumer_disputed": None,
    }


def _raw(rng: random.Random) -> dict:
    row = _make_complaint(rng, None)
    id_format = rng.choice(_RAW_IDS)
    row["complaint_id"] = id_format.format(
        rng.choice([7, *rng.sample(range(1, 2500), 2)])
    )
    for name in ("date_received", "date_sent_to_company"):
        row[name] = row[name] and row[name].strftime(rng.choice(_RAW_DATES))
    return {EXPORT_NAMES.get(name, name): value for name, value in row.items()}


def _make_csv_export(rng: random.Random, num_records: int) -> str:
    columns = rng.sample(EXPORT_FIELDS, len(EXPORT_FIELDS))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"]))
    writer.writerow(
        [*(f" {name.replace('_', ' ').title()}?" for name in columns), "Desk / Shift"]
    )
    for _ in range(num_records):
        row = _raw(rng)
        fields = [
            *(row[name] for name in columns),
            rng.choice(_EDGE_CASE_STRINGS),
            "surplus",
        ]
        writer.writerow(fields[: rng.choice([12, 19, 19, 19, 20])])
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _make_update(rng: random.Random, update_id: int) -> dict:
    complaint_id = rng.choice(
        [7, rng.randrange(1300, 1700), rng.choice([None, *range(20)])]
    )
    row = _make_complaint(rng, complaint_id)
    row[rng.choice(["product", "company", "date_received", *["sub_issue"] * 30])] = None
    revised_at = make_timestamp(rng.randrange(0, 96, 3) - 0.001)
    delivery_date = revised_at.date() + timedelta(days=rng.choice([0, 0, 1, 2, 9]))
    return {
        "update_id": update_id,
        "delivery_date": delivery_date,
        "revised_at": revised_at,
        **row,
    }


def _make_prediction(rng: random.Random, prediction_id: int) -> dict:
    edge_cases = [None, -1.0, 1.5, float("nan"), 0.0, 0.5, 1.0]
    return {
        "prediction_id": prediction_id,
        "complaint_id": rng.choice([7, *rng.sample(range(1100, 1600), 2)]),
        "model_version": rng.choice(["v1", "v2", "v10", "V1", ""]),
        "scored_at": make_timestamp(rng.randrange(3)),
        "probability": rng.choice(
            [rng.random(), rng.randrange(11) / 10, rng.choice(edge_cases)]
        ),
    }


def _make_views() -> list[dict]:
    date_range = {"date_from": date(2025, 2, 14), "date_to": date(2025, 5, 2)}
    filters = [
        {},
        {"products": [], "states": [], **date_range},
        {
            "products": ["Card", "Card", "", None],
            "states": ["BF", "BF", ""],
            **date_range,
        },
        {"products": ["any", "card", "BF"]},
        {"products": [None]},
        {"states": [None]},
        {"states": ["BG", None], "date_from": date(2025, 6, 1)},
        {"products": ["Card"], "date_to": date(2024, 1, 1)},
        {"date_from": date_range["date_to"], "date_to": date_range["date_from"]},
    ]
    return [{"view_id": view_id, **view} for view_id, view in enumerate(filters)]


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables, using a fixed seed for deterministic output."""
    rng = random.Random(7)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    ids = [-(2**63), -1, 2**63 - 1, *range(1500)]
    raw_rows = add_duplicates([_raw(rng) for _ in range(1500)])
    export = _make_csv_export(rng, 400)
    tables = {
        "complaints": [_make_complaint(rng, n) for n in rng.sample(ids, len(ids))],
        "complaint_feed": [
            {
                "feed_row": position,
                "source_file": rng.choice(["", "a,b.csv", "NA"]),
                **row,
            }
            for position, row in zip(rng.sample(range(10_000), len(raw_rows)), raw_rows)
        ],
        "complaint_archives": [
            *(archive(n, _make_csv_export(rng, 60 * n)) for n in (3, 0, 1)),
            archive(4, export, file_name="again.zip"),
            archive(2, export, file_name="again.zip"),
            archive(5, None),
            archive(6, b"<html>Service unavailable</html>"),
            archive(7, zipped({"records.csv": export})[:-30]),
            archive(8, zipped({"notes.txt": "nothing here"})),
        ],
        "complaint_updates": add_duplicates([_make_update(rng, n) for n in range(900)]),
        "prediction_log": add_duplicates(
            [_make_prediction(rng, n) for n in range(2000)]
        ),
        "company_exposure": [
            {
                "filing_id": filing_id,
                "company": rng.choice(_COMPANIES),
                "product": rng.choice([*_PRODUCTS, "Retired"]),
                "as_of_date": date(
                    *map(rng.choice, ([2024, 2025], [3, 6, 7], [1, 30]))
                ),
                "accounts": rng.choice([None, 0, -5, 3, 1000, 2**62]),
            }
            for filing_id in range(300)
        ],
        "dashboard_views": _make_views(),
    }
    for name, rows in tables.items():
        write_input(folder, name, rows)
