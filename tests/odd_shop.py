"""Small synthetic test dataset dominated by edge cases: ties, duplicates, nulls and malformed values."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_utc
from tillhouse.entities import ENTITIES, Entity
from tillhouse.sources.layers import BRONZE_SCHEMA

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
}

# Boundary cases: dates 3 and 7 days apart or at month end, and times exactly and just over 30 minutes apart.
DAYS = ["2025-02-28", "2025-03-24", "2025-03-28", "2025-03-31", "2025-04-20"]
TIMES_OF_DAY = ["23:00", "23:30", "23:30:00.000001", "23:59:59.999999"]
TIMESTAMPS = [
    parse_utc(f"{day}T{time}") + timedelta(hours=offset)
    for day in DAYS
    for time in TIMES_OF_DAY
    for offset in (0, 1)
]

VALUES_BY_TYPE = {
    "int": [1, 1, 2, 50],
    "boolean": [True, False],
    "decimal(12,2)": [
        Decimal(text) for text in ("0.01", "5.00", "10.00", "10.00", "9999999999.99")
    ],
    "timestamp": TIMESTAMPS,
    "string": ["a", "A", "\t", "\uffee", "\U0001f600", 'q"\\,\n'],
    "order_status": ["created", "paid", "paid", "cancelled", "CANCELLED"],
    "payment_status": [
        "captured",
        "captured",
        "failed",
        "authorized",
        "refunded",
        "Failed",
    ],
    "event_type": ["product_view"] * 3
    + ["add_to_cart"] * 2
    + ["checkout_started", "purchase", "Purchase"],
    "currency": ["BRL"] * 9 + ["brl"],
    "email": [
        f"{name}{number}@shop.example"
        for name in ("e", "E", "\u00e9", "\u00c9")
        for number in range(6)
    ],
}
ID_COUNTS = {
    "customer_id": 30,
    "product_id": 14,
    "order_id": 120,
    "transaction_id": 150,
    "event_id": 400,
}
SESSION_COUNT = 90
INVALID_VALUES = [
    None,
    "",
    "  ",
    "-1",
    "0",
    "2.0",
    "12,50",
    "R$ 9.90",
    "2025-04-31T10:15:00",
]

# Fields that can be null in a silver row because no quality rule validates them.
NULLABLE_FIELDS = {
    "customers": {"full_name", "city", "state"},
    "products": {"sku", "product_name", "category", "is_active", "updated_at"},
    "orders": {"product_id", "order_status"},
    "transactions": {"payment_method", "payment_status"},
    "events": {"customer_id", "event_type", "product_id", "device_type"},
}


def write_dataset(output_dir: Path, seed: int = 0, *, empty: bool = False) -> str:
    """Write every dataset table as Parquet, with no rows if ``empty`` is set, and return the directory path."""
    rng = Random(seed)

    def write_table(
        name: str, fields: dict[str, str], rows: list[dict[str, Any]]
    ) -> None:
        schema = pa.schema(
            {field: ARROW_TYPES[sql_type] for field, sql_type in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )

    bronze_rows, uploads = [], []
    for entity in ENTITIES:
        keys = [
            f"{entity.key[0]}{number}"
            for number in range(ID_COUNTS[entity.key])
            if rng.random() < 0.8
        ]
        write_table(
            f"stored_{entity.name}",
            dict(entity.fields),
            [_random_silver_row(rng, entity, key) for key in keys],
        )
        raw_records = [_random_raw_record(rng, entity) for _ in range(200)]
        raw_records += rng.choices(raw_records, k=40) + raw_records[:1] * 100
        batch_rows = [
            record | {"batch_date": date(2025, 5, rng.choice([1, 5, 6, 7, 8, 11]))}
            for record in raw_records
        ]
        write_table(
            f"raw_{entity.name}",
            dict.fromkeys(entity.fields, "string") | {"batch_date": "date"},
            batch_rows,
        )
        bronze_rows += [
            _random_bronze_row(rng, entity, record) for record in raw_records
        ]
        uploads += [
            _random_csv_upload(rng, entity, number, rng.sample(raw_records, number))
            for number in range(4)
        ]
    write_table(
        "bronze_records",
        dict(column.split() for column in BRONZE_SCHEMA.split(", ")),
        bronze_rows,
    )
    write_table("landing_files", {"file_path": "string", "content": "string"}, uploads)
    return str(output_dir)


def _random_value(rng: Random, name: str, sql_type: str) -> Any:
    if not name.endswith("_id"):
        return rng.choice(VALUES_BY_TYPE.get(name) or VALUES_BY_TYPE[sql_type])
    number = (
        0 if rng.random() < 1 / 3 else rng.randrange(ID_COUNTS.get(name, SESSION_COUNT))
    )
    return f"{name[0]}{number}"


def _random_silver_row(rng: Random, entity: Entity, key: str) -> dict[str, Any]:
    row = {
        name: _random_value(rng, name, sql_type)
        for name, sql_type in entity.fields.items()
    } | {entity.key: key}
    row["updated_at"] = rng.choice(TIMESTAMPS[: len(TIMESTAMPS) // 2])
    return row | {
        name: None
        for name in sorted(NULLABLE_FIELDS[entity.name])
        if rng.random() < 0.2
    }


def _random_raw_record(rng: Random, entity: Entity) -> dict[str, str | None]:
    def random_raw_value(name: str, sql_type: str) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(INVALID_VALUES)
        return rng.choice(["{}", "{}", " {} "]).format(
            _random_value(rng, name, sql_type)
        )

    return {
        name: random_raw_value(name, sql_type)
        for name, sql_type in entity.fields.items()
    }


def _random_bronze_row(
    rng: Random, entity: Entity, record: dict[str, Any]
) -> dict[str, Any]:
    extra_fields = rng.choice(
        [
            {},
            {"quantity": 3},
            {"sales_channel": " app "},
            {"coupon_code": 7, "tags": [{"a": None}]},
        ]
    )
    payload = json.dumps(record | extra_fields, sort_keys=rng.random() < 0.5)
    ingestion_ts = parse_utc(f"2025-05-{rng.choice([8, 9, 10]):02d}T02:00")
    return {
        "payload": rng.choice([payload] * 18 + [payload[:-9], f"[{payload}]"]),
        "source_system": rng.choice(["api", " csv ", " "]),
        "entity": rng.choice([entity.name] * 19 + [entity.name.title()]),
        "source_file": rng.choice(["a.csv", " b.csv", ""]),
        "ingestion_ts": ingestion_ts,
        "ingestion_date": ingestion_ts.date(),
        "batch_id": rng.choice(["run", " walk", f"run {ingestion_ts.day}"]),
    }


def _random_csv_upload(
    rng: Random, entity: Entity, store_id: int, records: list[dict[str, Any]]
) -> dict[str, str]:
    columns = rng.sample([*entity.fields, "extra"], len(entity.fields))
    content = io.StringIO()
    writer = csv.DictWriter(content, columns, restval="more", extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return {
        "file_path": f"store={store_id}/{entity.name}.csv",
        "content": content.getvalue(),
    }
