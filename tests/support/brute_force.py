"""Brute-force Python reference implementations of ledger rules that are hard to express in SQL."""

import json
import re
from functools import cache

from tallyworks.functions.addresses import ALPHABET
from tests.support.tables import address_of, read_rows

ENTRY_SCHEMA = {
    "fee": int,
    "block_time": int,
    "block_height": int,
    "outputs_value": int,
    "inputs": [{"prev_addresses": [str]}],
    "outputs": [{"addresses": [str]}],
}


@cache
def is_valid(address: str | None) -> bool:
    """Return whether the address round-trips through Base58Check decoding and encoding."""
    text = (address or "").rstrip()
    if not set(text) <= set(ALPHABET):
        return False
    number = sum(
        ALPHABET.index(digit) * 58**power for power, digit in enumerate(reversed(text))
    )
    leading_zeros = bytes(len(text) - len(text.lstrip("1")))
    return (
        address_of(
            (leading_zeros + number.to_bytes(len(text), "big").lstrip(b"\0"))[:-4]
        )
        == text
    )


def clean(entry: dict | None) -> dict:
    """Flatten a raw entry into its downstream format, dropping invalid addresses."""
    entry = entry or {}

    def get_valid_addresses(array_field: str, address_field: str) -> list[str]:
        address_lists = [
            (item or {}).get(address_field) or []
            for item in entry.get(array_field) or []
        ]
        return [
            address
            for addresses in address_lists
            for address in addresses
            if is_valid(address)
        ]

    amounts = [entry.get("fee"), entry.get("outputs_value")]
    return {
        "fee": entry.get("fee"),
        "block_time": entry.get("block_time"),
        "block_height": entry.get("block_height"),
        "transaction_value": None if None in amounts else sum(amounts),
        "input_addresses": get_valid_addresses("inputs", "prev_addresses"),
        "output_addresses": get_valid_addresses("outputs", "addresses"),
    }


def records(data_dir: str) -> list[dict]:
    """Return the first occurrence of each record, with ``senders`` and ``receivers`` address sets."""
    first_by_key = {}
    for page in sorted(
        read_rows(data_dir, "block_pages"), key=lambda page: page["fetch_id"]
    ):
        for pos, record in enumerate(map(clean, page["txs"] or [])):
            record["senders"] = {
                address.rstrip() for address in record["input_addresses"]
            }
            record["receivers"] = {
                address.rstrip() for address in record["output_addresses"]
            }
            first_by_key.setdefault((record["block_height"], page["page"], pos), record)
    return [record for key, record in first_by_key.items() if None not in key]


def known(records: list[dict], field: str) -> list:
    return [record[field] for record in records if record[field] is not None]


def total(records: list[dict], field: str) -> int | None:
    return sum(values) if (values := known(records, field)) else None


def n_addresses(records: list[dict]) -> int:
    return sum(
        len(record["input_addresses"] + record["output_addresses"])
        for record in records
    )


def parse_feed_response(
    response: dict,
) -> tuple[str, int | None, int | None, list | None]:
    """Parse a feed response into its outcome, page number, page total and entries."""

    def make_error_result(outcome: str) -> tuple:
        return outcome, None, None, None

    if response["http_status"] != 200:
        return make_error_result(
            "rate_limited" if response["http_status"] == 429 else "http_error"
        )
    try:
        payload = json.loads(response["body"] or "")
    except ValueError:
        return make_error_result("bad_json")
    if not isinstance(payload, dict):
        return make_error_result("bad_json")
    data = payload.get("data")
    if not isinstance(data, dict) or not isinstance(data.get("list"), list):
        return make_error_result("no_list")
    pagination = [_count(data.get("page")), _count(data.get("page_total"))]
    if None in pagination:
        return make_error_result("bad_paging")
    if not _matches_schema(data["list"], [ENTRY_SCHEMA]):
        return make_error_result("bad_record")
    return "ok", *pagination, data["list"]


def _count(value) -> int | None:
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def _matches_schema(value, schema) -> bool:
    if value is None:
        return True
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(value.get(key), schema[key]) for key in schema
        )
    return type(value) is schema and (schema is str or -(2**63) <= value < 2**63)
