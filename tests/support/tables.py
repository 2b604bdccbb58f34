"""Build input tables from dictionaries. Columns omitted from a row default to null."""

from datetime import datetime
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.functions.addresses import ALPHABET
from tallyworks.sources.schemas import TABLE_SCHEMAS

at = datetime.fromisoformat


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_to_inbox(inbox: Path, **tables: list[dict]) -> str:
    """Write one new Parquet file per table to a streaming job's input directory."""
    for table_name, rows in tables.items():
        (inbox / table_name).mkdir(parents=True, exist_ok=True)
        # File streams ignore dot-prefixed names, so they never read a partially written file.
        temp_path = inbox / table_name / ".landing"
        pq.write_table(_to_arrow_table(table_name, rows), temp_path)
        temp_path.rename(inbox / table_name / f"{uuid4().hex}.parquet")
    return str(inbox)


def address_of(payload: bytes) -> str:
    """Encode any payload as a valid Base58Check address. These are synthetic and have no owner."""
    checksummed = payload + sha256(sha256(payload).digest()).digest()[:4]
    number = int.from_bytes(checksummed, "big")
    digits = [
        ALPHABET[number // 58**power % 58]
        for power in reversed(range(2 * len(checksummed)))
    ]
    return "1" * (len(checksummed) - len(checksummed.lstrip(b"\0"))) + "".join(
        digits
    ).lstrip("1")


def entry(
    height: int | None, fee: int | None = 1, inputs=(), outputs=(), **overrides
) -> dict:
    return {
        "block_height": height,
        "fee": fee,
        "block_time": 1_700_000_000,
        "outputs_value": 100,
        "inputs": [{"prev_addresses": [address]} for address in inputs],
        "outputs": [{"addresses": [address]} for address in outputs],
        **overrides,
    }


def page(fetch_id: int, page_number: int | None, txs: list | None, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": at("2024-01-01"),
        "requested_page": page_number or 1,
        "page": page_number,
        "page_total": 9,
        "txs": txs,
        **overrides,
    }


def make_transaction(id: int, timestamp: str | None, **overrides) -> dict:
    return {
        "id": id,
        "card_id": 1,
        "merchant_name": "Shop",
        "status": "completed",
        "transaction_amount": 8.0,
        "transaction_currency": "USD",
        "tx_date": timestamp and at(timestamp),
        **overrides,
    }


def make_card_instance(
    id: int,
    card_id: int | None,
    created: str | None,
    activated: str | None = None,
    ended: str | None = None,
) -> dict:
    timestamps = {
        "creation_date": created,
        "activation_date": activated,
        "deactivation_date": ended,
    }
    return {
        "id": id,
        "card_id": card_id,
        **{
            column: timestamp and at(timestamp)
            for column, timestamp in timestamps.items()
        },
    }


def make_shipment(
    card_instance_id: int, timestamp: str, status: str = "shipped"
) -> dict:
    return {
        "card_instance_id": card_instance_id,
        "status": status,
        "creation_date": at(timestamp),
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )
