"""A small synthetic dataset covering the edge cases that the table constraints allow.

The data is skewed: one patient, one date, one amount and one insurer each account for about a
third of the rows. Names differ only in case, whitespace or Unicode normalization, IDs are huge or
negative, and raw cells, request bodies and log lines are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import (
    append_rows,
    as_text,
    make_bill,
    patient,
    make_release,
    make_signoff,
    make_visit,
)
from wardlens.sources.schemas import CLAIM_LABELS, GENDERS, RISK_LABELS, VISIT_TYPES

EDGE_CASE_CITIES = [
    "Northby",
    "northby",
    "S\xf6rn",
    "So\N{COMBINING DIAERESIS}rn",
    'A, "B"',
    "\U0001f3e5",
]
EDGE_CASE_INSURERS = [
    "Acorn",
    "Birch",
    "birch",
    None,
    "",
    "  ",
    "Unknown",
    "(missing)",
    "o'Brien \\ Co",
]
EDGE_CASE_DEPARTMENTS = ["Heart", "Heart ", "Lung", "", "Eye\nand ear", "a=b.c`d"]
MALFORMED_CELLS = [
    None,
    "",
    "  ",
    " 7 ",
    "007",
    "+7",
    "7.9",
    "-0",
    "-0.5",
    "-3h",
    "1e3",
    "NaN",
    "7\n",
    "\t7",
    "7.",
    "\N{FULLWIDTH DIGIT SEVEN}",
    "2147483648",
    "9223372036854775808",
    "9" * 400,
    "0.005",
    "2025-02-30",
    "2025-1-5",
    "0000-01-01",
    "2025-03-03 ",
    "2025-03-03T00:00",
    "high",
    'a,"b"\r\nc',
]
MALFORMED_JSON_VALUES = [
    None,
    True,
    [],
    {},
    "",
    " ",
    "7",
    "7.0",
    " 7",
    "1e1",
    -1,
    0.5,
    7.0,
    121,
    "x" * 81,
    "northby",
    "2025-02-30",
    "2025-03-03T25:00:00",
    "2024-12-30T23:30:00-05:00",
    "03/03/2025",
]
MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "[]",
    "7",
    '"{}"',
    "{}",
    "{",
    "{'age': 1}",
    "{} {}",
    "{}]",
]

ALLOWED_VALUES = [
    {"field_name": field, "allowed_value": value}
    for field, values in {
        "gender": GENDERS,
        "city": EDGE_CASE_CITIES[::2],
        "insurance_provider": ["Acorn", "Birch", "Never seen"],
        "department": ["Heart", "Lung"],
        "visit_type": VISIT_TYPES,
    }.items()
    for value in values
]


def make_risk_request(**overrides) -> dict:
    return {
        "age": 40,
        "gender": "F",
        "city": "Northby",
        "insurance_provider": "Acorn",
        "chronic_flag": 0,
        "department": "Heart",
        "visit_type": "OPD",
        "doctor_id": 7,
        "length_of_stay_hours": 4.5,
        "patient_prior_visit_count": 2,
        "patient_prior_avg_los_hours": 3,
        "patient_prior_avg_los_missing_flag": 0,
        "registration_date": "2020-01-01",
        "visit_date": "2025-03-03",
    } | overrides


def make_claim_request(**overrides) -> dict:
    return (
        make_risk_request(
            billed_amount=100.25,
            billing_date="2025-03-05",
            provider_prior_claim_count=30,
            provider_prior_rejection_rate=0.2,
            provider_prior_rejection_missing_flag=0,
            high_billed_amount_flag=0,
            billed_amount_outlier_flag=0,
            length_of_stay_hours_outlier_flag=0,
        )
        | overrides
    )


def make_api_call(
    call_id: int, endpoint: str, body: dict | str | None, day: int = 1
) -> dict:
    return {
        "call_id": call_id,
        "received_at": datetime(2025, 7, day, 23, 59, 59, 999_999),
        "endpoint": endpoint,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_log_entry(**overrides) -> dict:
    return {
        "request_id": "r1",
        "model_name": "claim",
        "model_version": "claim-v1",
        "prediction": "Paid",
        "probabilities": {"Paid": 0.5, "Pending": "0.3", "Rejected": 0},
        "feature_hash": "abc",
        "api_version": "1.0.0",
        "logged_at_utc": "2025-07-01T23:30:00+00:00",
    } | overrides


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    patients, visits, billing = _generate_core_tables(rng, first_id=0, size=420)
    incoming_tables = _generate_core_tables(rng, first_id=380, size=120)
    return {
        "patients": patients,
        "visits": visits,
        "billing": billing,
        **{
            f"raw_{name}": _generate_raw_rows(rng, new_rows + existing_rows[:15])
            for name, new_rows, existing_rows in zip(
                ("patients", "visits", "billing"),
                incoming_tables,
                (patients, visits, billing),
            )
        },
        "allowed_values": ALLOWED_VALUES,
        "scoring_requests": _generate_api_calls(rng, billing),
        "audit_log": _generate_audit_log(rng),
        "past_predictions": _generate_predictions(rng, visits, billing),
        **_generate_governance_tables(rng),
    }


def write_edge_case_data(data_dir: Path) -> str:
    return append_rows(data_dir, **generate_edge_case_tables())


def _skewed_choice(rng: random.Random, hot_value, other_value):
    return hot_value if rng.random() < 0.35 else other_value


def _random_date(rng: random.Random) -> date:
    return _skewed_choice(
        rng, date(2024, 12, 30), date(2024, 9, 1) + timedelta(rng.randrange(165))
    )


def _generate_core_tables(
    rng: random.Random, first_id: int, size: int
) -> tuple[list, list, list]:
    patient_ids = [2**62, -5, *range(first_id // 8, first_id // 8 + 60)]
    patients = [
        patient(
            patient_id,
            age=rng.choice([0, 17, 18, 35, 36, 50, 51, 65, 66, 120]),
            gender=rng.choice(GENDERS),
            city=rng.choice(EDGE_CASE_CITIES),
            insurance_provider=_skewed_choice(
                rng, None, rng.choice(EDGE_CASE_INSURERS)
            ),
            chronic_flag=rng.randrange(2),
            registration_date=_random_date(rng),
        )
        for patient_id in patient_ids[:-4]
    ]
    visits = [
        make_visit(
            2**53 + i,
            _skewed_choice(rng, 2**62, rng.choice(patient_ids[:-8] + patient_ids[-4:])),
            visit_date=_random_date(rng),
            department=rng.choice(EDGE_CASE_DEPARTMENTS),
            visit_type=rng.choice(VISIT_TYPES),
            length_of_stay_hours=_skewed_choice(
                rng, 0.0, int(rng.expovariate(0.02)) / 8
            ),
            risk_score=rng.choice(RISK_LABELS),
            doctor_id=rng.randrange(-2, 150),
        )
        for i in range(first_id, first_id + size)
    ]
    billing = []
    for i in range(first_id + 20, first_id + size + 10):
        cents = _skewed_choice(
            rng, 50_000, rng.choice([0, 10**12, *rng.sample(range(10**5), 30)])
        )
        approved_amount = rng.choice(
            [None, Decimal("0.00"), Decimal(cents // 3).scaleb(-2)]
        )
        billing.append(
            make_bill(
                2**40 - i - (first_id and rng.random() < 0.1),
                2**53 + i,
                billed_amount=Decimal(cents).scaleb(-2),
                approved_amount=approved_amount,
                claim_status=rng.choice(CLAIM_LABELS),
                payment_days=rng.choice([None, 0, *[30] * 8, 2**31 - 1]),
                billing_date=_random_date(rng),
            )
        )
    return patients, visits, billing


def _generate_raw_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    columns = list(rows[0])
    malformed = [
        as_text(rng.choice(rows[:10]), **{column: cell})
        for column in columns
        for cell in MALFORMED_CELLS
    ]
    duplicates = [as_text(rows[20])] * 150
    return [
        *map(as_text, rows),
        *malformed,
        *duplicates,
        dict.fromkeys(columns),
        {c: c for c in columns},
    ]


def _generate_api_calls(rng: random.Random, billing: list[dict]) -> list[dict]:
    requests = [
        (rng.choice(["risk", "claim"]), text) for text in (None, *MALFORMED_JSON)
    ]
    requests += [
        ("risk", make_claim_request()),
        ("claim", make_risk_request()),
        ("Risk", make_risk_request()),
    ]
    for field in (*make_claim_request(), "request_id", "bill_id", "Age", "a,b"):
        requests += [
            ("claim", make_claim_request(**{field: value}))
            for value in MALFORMED_JSON_VALUES
        ]
    for i in range(120):
        overrides = {
            "request_id": _skewed_choice(rng, "r1", f" r{i // 2}"),
            "age": rng.randrange(121),
        }
        claim = make_claim_request(bill_id=billing[i // 3]["bill_id"], **overrides)
        requests += [("risk", make_risk_request(**overrides)), ("claim", claim)]
    return [
        make_api_call(i, *request, day=rng.randint(1, 9))
        for i, request in enumerate(requests)
    ]


def _generate_audit_log(rng: random.Random) -> list[dict]:
    entries = [
        make_log_entry(**{field: value})
        for field in (*make_log_entry(), "extra")
        for value in (None, "", " ", 7, ["x"], "unknown")
    ]
    entries += [
        make_log_entry(
            request_id=_skewed_choice(rng, "r1", f"r{rng.randrange(60)}"),
            prediction=rng.choice([*CLAIM_LABELS, "High"]),
            logged_at_utc=f"2025-07-0{rng.randint(1, 4)}T23:30:00.25{utc_offset}",
        )
        for utc_offset in ("+00:00", "Z", "-05:00") * 40
    ]
    valid_line = json.dumps(make_log_entry())
    lines = [
        *map(json.dumps, entries),
        *MALFORMED_JSON,
        f"\t{valid_line} ",
        valid_line[:-1],
        valid_line * 2,
    ]
    return [{"line_id": i, "line_text": line} for i, line in enumerate(lines)]


def _generate_predictions(
    rng: random.Random, visits: list[dict], billing: list[dict]
) -> list[dict]:
    models = [
        (task, algorithm, labels)
        for task, labels in (("risk", RISK_LABELS), ("claim", CLAIM_LABELS))
        for algorithm in ("logistic_regression", "random_forest")
    ]
    edge_case_models = [("risk", "lone", ["Low"]), ("other", "random_forest", ["High"])]
    return [
        {
            "prediction_id": -i,
            "visit_id": _skewed_choice(rng, visits[30], rng.choice(visits + billing))[
                "visit_id"
            ],
            "model_name": task,
            "algorithm": algorithm,
            "prediction": rng.choice([*labels * 5, "high", "Paid"]),
            "scored_at": datetime.combine(_random_date(rng), datetime.max.time()),
        }
        for i, (task, algorithm, labels) in enumerate(models * 150 + edge_case_models)
    ]


def _generate_governance_tables(rng: random.Random) -> dict[str, list[dict]]:
    subjects = ["data_science", "finance", "Finance", "governance", "new_categories"]
    return {
        "model_releases": [
            make_release(1, "risk", baseline_recall=1.0),
            make_release(2, "risk", baseline_recall=None),
            make_release(3, "claim", model_version="claim-v1", selected_at=None),
            make_release(4, "claim", model_version="Claim-v1 "),
        ],
        "prediction_releases": [
            {
                "prediction_id": -i,
                "release_id": _skewed_choice(rng, 1, rng.randrange(6)),
            }
            for i in range(20, 620)
        ],
        "promotion_signoffs": [
            make_signoff(
                i,
                rng.randrange(5),
                rng.choice(subjects),
                approved=rng.choice([True, True, False, None]),
                signed_at=datetime(2025, 6, rng.randint(1, 2)),
            )
            for i in range(80)
        ],
    }
