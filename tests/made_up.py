"""Synthetic test data. All IDs, locations and corrupted lines are fictional."""

import csv
import io
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slotrank import schema
from slotrank.operators.splits import DEFAULT_CUTOFF

TABLE_SCHEMAS = {
    "train_actions": to_arrow_schema(schema.ACTIONS_SCHEMA),
    "test_actions": to_arrow_schema(schema.ACTIONS_SCHEMA),
    "item_metadata": to_arrow_schema(schema.ITEMS_SCHEMA),
    "submission_template": to_arrow_schema(schema.TEMPLATE_SCHEMA),
    "raw_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
}

ITEM_IDS = [
    "1",
    "12",
    "23",
    "3",
    "9",
    "10",
    "007",
    "7",
    "unknown",
    "a b",
    "～",
    "\U0001f600",
    "",
    *"ABCDEFGHIJK",
]
CITIES = [
    "Alpha, North",
    "alpha, North",
    "Beta, North\t",
    "Gamma",
    "A, B, South ",
    'The "Bay",',
    "Café, Sud",
]
PRICES = [
    "50",
    "50",
    "80",
    "120",
    "35",
    "007",
    "0",
    "999999999",
    "1000000000",
    "",
    "n/a",
    "79.5",
    "-1",
    " 5",
    "٥",
]
FILTERS = [
    None,
    None,
    "",
    "Sort by Price|Best Value",
    "sort by price",
    "Focus on Rating|Sort By Distance",
]
TAGS = [
    *[
        "1 Star",
        "3 Star",
        "5 Star",
        "From 3 Stars",
        "Satisfactory Rating",
        "Very Good Rating",
        "Excellent Rating",
    ],
    *[
        "Hotel",
        "hotel",
        " Hotel",
        "Towels, Linen",
        'Screen 40"',
        "St. `Anne`",
        "os",
        "rice",
        "",
    ],
]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table_name]), path)


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_action(
    session_id: str,
    timestamp: int,
    step: int,
    action_type: str,
    reference: str | None,
    **overrides,
) -> dict:
    defaults = dict.fromkeys(schema.ACTIONS_SCHEMA.names) | {
        "user_id": "u1",
        "platform": "AA",
        "city": CITIES[0],
    }
    required_fields = {
        "session_id": session_id,
        "timestamp": timestamp,
        "step": step,
        "action_type": action_type,
    }
    return (
        defaults
        | required_fields
        | {"reference": reference, "device": "desktop"}
        | overrides
    )


def format_csv_line(values: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_session(
    rng: random.Random, session_id: str, length: int, null_reference_rate: float
) -> list[dict]:
    timestamp = DEFAULT_CUTOFF + rng.randrange(-4, 4) * 21_600
    step = 0
    city, rows = rng.choice(CITIES), {}
    for _ in range(length):
        timestamp += rng.choices(
            [0, 1, 30, -20, 86_400, 90_000], [30, 20, 50, 5, 20 / length, 20 / length]
        )[0]
        step = 1 if rng.random() < 0.1 else step + 1
        city = rng.choice(CITIES) if rng.random() < 0.2 else city
        action_type = rng.choice(
            [*schema.ACTION_TYPES, *[schema.CLICKOUT] * 6, "Clickout Item"]
        )
        impressions = rng.choices(ITEM_IDS, k=rng.choice([0, 1, 2, 5, 9, 12]))
        reference = rng.choice(
            [
                *impressions,
                *impressions,
                *rng.sample(ITEM_IDS, 4),
                "٣½",
                "12\n",
                f"rare {rng.randrange(99)}",
            ]
        )
        has_impressions = rng.random() < (
            0.9 if action_type == schema.CLICKOUT else 0.05
        )
        prices = rng.choices(
            PRICES[: rng.choice([2, 7, 15])],
            k=max(0, len(impressions) + rng.choice([0, 0, 0, -2, 2])),
        )
        rows[timestamp, step] = make_action(
            session_id,
            timestamp,
            step,
            action_type,
            None if rng.random() < null_reference_rate else reference,
            user_id=rng.choice(["u1", "u1", "u1", " u,2"]),
            platform=rng.choice(["AA", "BB", "aa"]),
            city=city,
            device=rng.choice(["desktop", "mobile", "tablet", "Mobile"]),
            current_filters=rng.choice(FILTERS),
            impressions="|".join(impressions) if has_impressions else None,
            prices="|".join(prices) if has_impressions and rng.random() < 0.9 else None,
        )
    return list(rows.values())


def _generate_log(
    rng: random.Random, n_sessions: int, null_reference_rate: float
) -> list[dict]:
    lengths = [3 * n_sessions, *rng.choices([1, 1, 2, 4, 8, 16], k=n_sessions)]
    rows = [
        row
        for index, length in enumerate(lengths)
        for row in _generate_session(rng, f"s{index}", length, null_reference_rate)
    ]
    rows += [*rng.sample(rows, len(rows) // 10), *[rows[1]] * 20]
    rng.shuffle(rows)
    return rows


def _items(rng: random.Random, item_ids: Sequence[str]) -> list[dict]:
    return [
        {
            "item_id": item_id,
            "properties": "|".join(rng.choices(TAGS, k=rng.randrange(12)))
            or rng.choice([None, ""]),
        }
        for item_id in item_ids
    ]
