"""A small, fully synthetic test dataset in which nearly every row is an edge case."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekmart.sources.dataset import SCHEMAS

ORDERS_SCHEMA = "o_orderkey bigint, o_orderstatus string, o_orderdate timestamp_ntz, o_orderpriority string"

SKEWED_USER_ID = "0123456789abcdef0123456789abcdef"
USER_IDS = [
    *[SKEWED_USER_ID] * 8,
    *(
        SKEWED_USER_ID.upper(),
        f"{SKEWED_USER_ID} ",
        f"{SKEWED_USER_ID}\n",
        "",
        " ",
        "é",
        "é",
        "～",
        "😀" * 255,
    ),
    *('a,"b"', "#c\\", "cr\rlf\r\n", "None"),
]
ATTEMPT_TYPES = [
    *["submit"] * 8,
    *["run"] * 4,
    " RuN ",
    "run\t",
    "Submit",
    "",
    "проверка",
    'x, "y"',
    "я" * 50,
]
PASSBACK_PARAMS = [
    *(f"context_id=c{i % 2}&resource_link_id=t{i}" for i in range(6) for _ in range(3)),
    "resource_link_id=t1&lis_outcome_service_url=u?a=b&lis_result_sourcedid=s&context_id=c1",
    "resource_link_id=&resource_link_id=t2&context_id=c1",
    "custom_resource_link_id=t3&resource_link_id=t=4\n&context_id",
    "note=x\nresource_link_id=t5&&=&context_id=c 1 ",
    'resource_link_id=t1 &note="quoted", \\"and\\\\',
    *("None", "", None),
]
# Week labels with gaps between them. All but two are Mondays.
WEEKS = [
    date.fromisoformat(day)
    for day in """2023-09-25 2023-10-02 2023-10-23 2023-11-27 2023-11-29 2023-12-04 2023-12-06 2024-01-01
    2024-01-08 2024-01-15 2024-01-29 2024-02-05 2024-02-12 2024-03-04""".split()
]
# Offsets exactly on, or one microsecond off, the link, burst, session and week boundaries.
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    60,
    60.000001,
    120,
    299.999999,
    300,
    1800,
    3600.000001,
    -1e-6,
    604_799.999999,
    604_800,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]
VALID_TIMESTAMP_STRINGS = [
    None,
    "2024-01-08 00:00:00",
    "2024-02-29 23:59:59.5",
    "2024-03-10 02:30:00.123456",
]
# Synthetic timestamps and payloads that are deliberately malformed.
INVALID_TIMESTAMP_STRINGS = [
    *(
        "",
        "2024-01-08",
        "2023-02-29 00:00:00",
        "2024-01-08 24:00:00",
        "2024-01-08 23:59:60",
        "1704790800",
    ),
    *(
        "2024-01-08T00:00:00",
        "2024-01-08 00:00:00\n",
        "2024-01-08 00:00:00.1234567",
        "0000-01-01 00:00:00",
    ),
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    "[null]",
    "[{}",
    "[{}] x",
    "[{}][{}]",
    "[{'a': 1}]",
    "[[{}]]",
]


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write one Parquet file per table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for name, ddl in {**SCHEMAS, "orders": ORDERS_SCHEMA}.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    attempts = [_generate_attempt(rng) for _ in range(1_200)]
    attempts += [(*row[:5], rng.choice(WEEKS[:3])) for row in rng.sample(attempts, 100)]
    attempts.append((None, None, None, "run", None, date(2023, 12, 18)))
    # Add low-activity learners who appear in only some weeks.
    attempts += [
        (f"rare{rng.randrange(25)}", *_generate_attempt(rng)[1:]) for _ in range(60)
    ]
    corrections = [
        (i, rng.randrange(1_150, 1_400), *_generate_attempt(rng)) for i in range(200)
    ]
    corrections.append((999, 1_300, *_generate_attempt(rng)))
    report_dates = [
        date(2023, 9, 3),
        date(2023, 10, 8),
        date(2024, 1, 10),
        date(2024, 1, 14),
        date(2024, 3, 3),
    ]
    return {
        "raw_stats": [(row_id, *row) for row_id, row in enumerate(attempts)],
        "attempt_corrections": corrections + rng.sample(corrections, 20),
        "staged_attempts": _generate_staged_attempts(rng),
        "agg_stats": [
            (
                week,
                rng.choice([None, 0, 90]),
                rng.choice([None, float("nan"), 0.0, 0.5]),
                rng.choice(EDGE_CASE_TIMESTAMPS),
            )
            for week in [date(2023, 8, 30), date(2023, 11, 6), *WEEKS[::2]]
        ]
        + [(date(2023, 12, 18), 1, 0.0, None)],
        "agg_user_attempts": [
            (report_date, user_id, rng.choice([None, 3, 4, 5]))
            for report_date in report_dates
            for user_id in rng.sample(sorted({*USER_IDS, "gone"}), 11)
        ],
        "agg_type_metrics": [
            (report_date, attempt_type, None)
            for report_date in report_dates
            for attempt_type in ("", "old")
        ],
        "orders": [
            (1, "F", datetime(1998, 1, 4, 23, 59, 59, 999_999), "high"),
            (2, None, datetime(1997, 1, 1), "high"),
            (3, "f", datetime(1998, 1, 1), ""),
            (4, "F", datetime(1998, 1, 5), None),
            (5, "F", None, None),
        ],
        **_generate_api_tables(rng),
    }


def _generate_attempt(rng: random.Random) -> tuple:
    week = rng.choice(WEEKS)
    created_at = datetime.combine(week, time.min) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )
    return (
        (
            None
            if week < date(2023, 11, 1) and rng.random() < 0.1
            else rng.choice(USER_IDS)
        ),
        rng.choice(PASSBACK_PARAMS),
        rng.choice([True, False, False, None]),
        rng.choice(ATTEMPT_TYPES),
        rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else created_at,
        week,
    )


def _generate_staged_attempts(rng: random.Random) -> list[tuple]:
    def make_staged_attempt(user_id=None, attempt_type=None, created_at=None) -> tuple:
        is_correct = rng.choice([1.0, 0.0, -0.0, 0.5, -1.0, None, float("nan")])
        created_at = (
            rng.choice(VALID_TIMESTAMP_STRINGS) if created_at is None else created_at
        )
        return (
            user_id or rng.choice([*USER_IDS, None]),
            rng.choice(PASSBACK_PARAMS),
            is_correct,
            attempt_type or rng.choice(ATTEMPT_TYPES),
            created_at,
        )

    new_week = date(2024, 3, 11)
    batches = [
        (WEEKS[8], 10),
        (WEEKS[8], 9),
        (WEEKS[9], 1),
        (WEEKS[9], 2),
        (WEEKS[0], 1),
        (new_week, -1),
    ]
    records = [(*batch, *make_staged_attempt()) for batch in batches for _ in range(60)]
    records += [
        (WEEKS[9], 2, *make_staged_attempt(created_at=timestamp))
        for timestamp in INVALID_TIMESTAMP_STRINGS
    ]
    records += [
        (WEEKS[0], 1, *make_staged_attempt("u" * 255 + " ", "t" * 51, timestamp))
        for timestamp in ("", None)
    ]
    return [(row_id, *row) for row_id, row in enumerate(records)]


def _generate_api_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_payload(omit_field: str | None = None, **overrides: object) -> str:
        records = []
        for _ in range(rng.randrange(5, 15)):
            fields = {
                "passback_params": rng.choice([*PASSBACK_PARAMS, 12, True]),
                "is_correct": rng.choice(
                    [1, 0, -0.0, 0.5, None, True, False, "", "0", "false", [], {}]
                ),
                "created_at": rng.choice(VALID_TIMESTAMP_STRINGS),
            }
            fields.pop(omit_field, None)
            sampled_fields = dict(
                rng.sample(sorted(fields.items()), rng.randrange(1, len(fields) + 1))
            )
            records.append(
                {
                    **sampled_fields,
                    "lti_user_id": rng.choice(USER_IDS),
                    "attempt_type": rng.choice(ATTEMPT_TYPES),
                    **overrides,
                }
            )
        return json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    fetches = [
        ("2023-10-23", 200, INVALID_PAYLOADS + [make_payload()]),
        ("2023-11-05", None, [make_payload()]),
        ("2024-01-14", 500, [make_payload()]),
        ("2024-01-14", 399, [make_payload(), " [ ] ", make_payload("is_correct")]),
        ("2024-01-21", 200, []),
        ("2024-02-01", 200, [make_payload(lti_user_id=None, attempt_type=None)]),
        (
            "2024-02-04",
            200,
            [make_payload(), make_payload(IS_CORRECT=1, meta={"a": [1]})],
        ),
        ("2024-02-16", 200, [make_payload("is_correct"), "[{}]"]),
        ("2024-02-25", 200, [make_payload(), make_payload()]),
        ("2024-03-03", 200, ["[]"]),
        (
            "2024-03-10",
            200,
            [
                make_payload(created_at=timestamp)
                for timestamp in [*INVALID_TIMESTAMP_STRINGS, 5]
            ],
        ),
        ("2024-03-17", 400, [make_payload(lti_user_id="😀" * 256)]),
        ("2024-03-24", 200, [make_payload(attempt_type="t" * 51)]),
    ]
    # All fetches share a timestamp, so the id breaks the tie for latest. One orphan chunk has no matching fetch.
    chunks = [
        (fetch_id, payload)
        for fetch_id, (_, _, payloads) in enumerate(fetches)
        for payload in payloads
    ] + [(99, make_payload())]
    return {
        "api_fetches": [
            (fetch_id, date.fromisoformat(ds), datetime(2024, 4, 1), status)
            for fetch_id, (ds, status, _) in enumerate(fetches)
        ],
        "api_payloads": [(chunk_id, *chunk) for chunk_id, chunk in enumerate(chunks)],
    }
