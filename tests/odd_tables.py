"""Generate small tables of edge-case values. All students, scores and malformed lines are synthetic test data."""

from __future__ import annotations

import datetime
import math
import random
import shutil
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from coursecast.schema import DECIMAL_MEASURES, OUTCOMES, INTEGER_MEASURES
from coursecast.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NOT_FINITE = (None, NAN, INF, -INF)
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "nan",
        "a",
        "A",
        "a ",
        "b.c",
        "it's",
        'say "hi"',
        "back\\slash",
        "${spark.master}",
        "`tick`",
        "x,y",
    ),
    *("é", "é", "～", "\U00020bb7", "tab\there", "-- note", "100%"),
)
DATES = (
    *(
        "5-1-2024",
        "05-01-2024",
        "29-2-2024",
        "31-12-2022",
        "1-6-2023",
        "17-08-2023",
        "9-10-1582",
        "1-1-0001",
    )
    * 4,
    *(
        None,
        "",
        "29-2-2023",
        "31-04-2024",
        "2024-03-15",
        "5-1-24",
        " 5-1-2024",
        "5-1-2024\n",
        "1-1-0000",
        "0-1-2024",
    ),
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_START = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
_HOT_ROW_ID = 3


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    fields = (
        field.replace("`", "").split() for field in SCHEMAS[table_name].split(",")
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
        ),
        path,
    )


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return _START + datetime.timedelta(
        hours=12 * rng.randrange(6), microseconds=rng.choice((-1, 0))
    )


def _maybe_edge_case(
    rng: random.Random,
    default: object,
    edge_cases: Sequence[object],
    share: float = 0.2,
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def random_record(rng: random.Random) -> dict:
    choices = {
        "student_id": ("S1",) * 20
        + (None, "s1", " S1", *(f"S{n}" for n in range(2, 40))),
        "name": (None, "x" * 2500, *EDGE_CASE_STRINGS),
        "gender": (None, "Female", "female", " Female", ""),
        "education_level": (None, *EDGE_CASE_STRINGS[6:16]),
        "employment_status": (None,),
        "city": (None, *EDGE_CASE_STRINGS),
        "device_type": (None, "Laptop"),
        "internet_connection_quality": ("Fair", "Good"),
        "course_id": (None, *(f"C{n}" for n in range(11))),
        "course_name": (None, *EDGE_CASE_STRINGS[:12]),
        "category": (None, "", "Design", "design"),
        "course_level": ("Starter",),
        "payment_mode": (None, *(f"P{n}" for n in range(10))),
        "fee_paid": ("Yes", "No"),
        "discount_used": ("Yes", "No", None),
        "enrollment_date": DATES,
        "completed": ("Completed",) * 6
        + ("Not Completed",) * 9
        + (None, "completed", "Completed ", ""),
    }
    values = {column: rng.choice(options) for column, options in choices.items()}
    values |= {
        column: _maybe_edge_case(rng, rng.randrange(9), (None, 0, -1))
        for column in INTEGER_MEASURES
    }
    values |= {
        column: _maybe_edge_case(
            rng,
            round(rng.uniform(0, 100), 1),
            (*NOT_FINITE, 0.0, -0.0, -1.0, 70.0, 100.0, 110.0),
        )
        for column in DECIMAL_MEASURES + OUTCOMES
    }
    return values | {
        "tutor_rating": 0.1,
        "mobile_share": rng.choice(NOT_FINITE),
        "help_requests": None,
    }


def enrollments(rng: random.Random) -> list[dict]:
    records = [random_record(rng) for _ in range(240)]
    records += records[:15] + [
        {},
        random_record(rng)
        | {"assignments_missed": 2**63 - 1, "login_frequency": 2**63 - 1},
    ]
    return [{"row_id": 3 * i - 30, **values} for i, values in enumerate(records)]


def new_enrollments(rng: random.Random) -> list[dict]:
    snapshots = [
        {
            "update_id": update_id,
            "updated_at": _random_timestamp(rng),
            **random_record(rng),
        }
        | {
            "completed": rng.choice((None, "Not Completed")),
            "tutor_rating": 2.1,
            "mobile_share": 5.0,
        }
        | _maybe_edge_case(
            rng,
            {},
            [
                dict.fromkeys(
                    ("city", "gender", "course_id", "employment_status"), "unseen"
                )
            ],
        )
        for update_id in rng.sample(range(1000), 120)
    ]
    return snapshots + rng.choices(snapshots, k=30) + snapshots[:1] * 50


def _random_scored_row_id(rng: random.Random) -> int | None:
    return _maybe_edge_case(rng, _HOT_ROW_ID, (None, -1, *range(0, 600, 3)), share=0.3)


def completion_scores(rng: random.Random) -> list[dict]:
    boundary_values = [
        math.nextafter(n / 199, direction)
        for n in range(200)
        for direction in (-1, n / 199, 2)
    ]
    logits = (0.0, 1.0, 1.0, -2.5, 4000.0, -4000.0, *NOT_FINITE)
    edge_cases = (*NOT_FINITE, -0.0, 0.5)
    runs = {
        1: [
            {
                "probability": _maybe_edge_case(
                    rng, rng.choice(boundary_values), edge_cases
                )
            }
            for _ in range(3000)
        ],
        2: [{"probability": 0.5} for _ in range(20)],
        3: [{"probability": rng.random() / 2, "label": 0} for _ in range(20)],
        4: [
            {"logit_0": rng.choice(logits), "logit_1": rng.choice(logits)}
            for _ in range(150)
        ],
        5: [
            {"logit_0": 1.0, "logit_1": 0.0, "probability": value, "label": 1}
            for value in (0.9, 1.5, NAN) * 7
        ],
        6: [{"probability": NAN}],
        7: [{"probability": i / 100, "label": int(i > 49)} for i in range(100)],
        8: [{"probability": 0.5 + rng.random() * 1e-12} for _ in range(200)],
    }
    scores = [
        {
            "run_id": run_id,
            "row_id": _random_scored_row_id(rng),
            "label": _maybe_edge_case(rng, rng.randrange(2), (None, -1, 2), 0.1),
        }
        | values
        for run_id, records in runs.items()
        for values in records
    ]
    return [
        {"score_id": i, "scored_at": _random_timestamp(rng), **values}
        for i, values in enumerate(scores)
    ]


def outcome_scores(rng: random.Random) -> list[dict]:
    groups = {
        (1, "project_grade"): [
            (rng.gauss(60, 9), _maybe_edge_case(rng, 60.0, NOT_FINITE, 0.1))
            for _ in range(2000)
        ],
        (1, "Project_Grade"): [(float(rng.randrange(11)), 0.0) for _ in range(512)],
        (1, ""): [(5.0, 5.0)] * 9,
        (2, "constant"): [(0.1, rng.random()) for _ in range(30)],
        (2, "single"): [(1.0, 3.0)],
        (2, "outlier"): [(rng.gauss(0, 1), 0.0) for _ in range(300)] + [(1e6, 0.0)],
        (3, "mostly tied"): [(2.0, 1.0)] * 40 + [(3.0, 0.0), (0.0, 4.0)],
        (3, "a few ulps"): [
            (1.0 + rng.randrange(4) * math.ulp(1.0) + n, float(n)) for n in (0, -1) * 60
        ],
        (4, "unusable"): [(NAN, 1.0), (1.0, None)],
    }
    scores = [
        {
            "run_id": run_id,
            "row_id": _random_scored_row_id(rng),
            "target": target,
            "actual": actual,
            "predicted": predicted,
        }
        for (run_id, target), pairs in groups.items()
        for actual, predicted in pairs
    ]
    return [
        {"prediction_id": i, "scored_at": _random_timestamp(rng), **values}
        for i, values in enumerate(scores)
    ]


def epoch_logs(rng: random.Random) -> list[dict]:
    def random_metric(trial_id: int) -> float | None:
        return _maybe_edge_case(
            rng,
            round(rng.random(), trial_id % 3),
            NOT_FINITE,
            share=1 if trial_id == 0 else 0.2,
        )

    entries = [
        {"trial_id": trial_id, "task": task, "epoch": epoch}
        | {name: random_metric(trial_id) for name in ("loss", "val_loss", "val_auc")}
        for trial_id in range(12)
        for task in ("regression", "classification", "Regression")
        for epoch in rng.choices(range(1, 71), k=rng.choice((1, 25, 90, 200)))
    ]
    rng.shuffle(entries)
    logs = [{"log_id": i, **values} for i, values in enumerate(entries)]
    return logs + rng.choices(logs, k=50)


def review_requests(rng: random.Random) -> list[dict]:
    student_ids = ("S1", "S1", "S2", "s3", "S4 ", "nobody", "", None)
    return [
        {
            "request_id": i,
            "student_id": student_id,
            "requested_at": _random_timestamp(rng),
        }
        for i, student_id in enumerate(student_ids)
    ]
