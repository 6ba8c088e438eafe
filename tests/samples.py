"""Factories for raw test records. All users, numbers, addresses and texts are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ringvault.sources import catalog
from ringvault.sources.source import Source

STAGED_TABLES = {
    source.table: source for source in catalog.SOURCES
} | catalog.LATER_DELIVERIES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_bill(created_at="2013-02-01", billing_sum="10", **overrides):
    keys = {
        "user_id": 1,
        "billing_period": "2013-01",
        "service": "tv",
        "tariff": "basic",
    }
    return keys | {"created_at": created_at, "billing_sum": billing_sum} | overrides


def make_payment(pay_date="2013-02-05", payment_sum="10", **overrides):
    return {
        "user_id": 1,
        "pay_doc_type": "card",
        "pay_doc_num": 1,
        "account": "a1",
        "phone": "555-0100",
        "billing_period": "2013-01",
        "pay_date": pay_date,
        "payment_sum": payment_sum and Decimal(payment_sum),
    } | overrides


def make_traffic_record(event_time="2013-01-10", **overrides):
    return {
        "user_id": 1,
        "timestamp_ms": round(
            parse_datetime(event_time).replace(tzinfo=UTC).timestamp() * 1000
        ),
        "device_id": "d1",
        "device_ip_addr": "192.0.2.1",
        "bytes_sent": 1,
        "bytes_received": 2,
    } | overrides


def make_ticket(start="2013-01-15", end=None, **overrides):
    text_fields = {"title": "Fault", "description": "No picture", "service": "tv"}
    return (
        {
            "user_id": "1",
            "start_time": parse_datetime(start),
            "end_time": parse_datetime(end),
        }
        | text_fields
        | overrides
    )


def make_profile(registered_at="2010-06-01", **overrides):
    return {
        "user_id": 1,
        "legal_type": "person",
        "district": "north",
        "billing_mode": "prepaid",
        "is_vip": False,
        "registered_at": parse_datetime(registered_at),
    } | overrides


def parse_datetime(text):
    return text and datetime.fromisoformat(text)


def make_arrow_table(source: Source, rows) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in source.raw_columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_rows(path: Path, source: Source, rows) -> None:
    """Write rows to Parquet using the source's raw schema. Arrow tables are written unchanged."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(source, rows), path
    )


def write_staging(folder: Path, **tables) -> str:
    assert set(tables) <= set(STAGED_TABLES)
    for table, source in STAGED_TABLES.items():
        write_rows(folder / f"{table}.parquet", source, tables.get(table, []))
    return str(folder)
