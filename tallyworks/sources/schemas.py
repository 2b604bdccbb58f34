"""Input table schemas. Timestamps are timezone-naive UTC; ledger amounts use the smallest unit."""

CARD_SCHEMA = "id bigint, creation_date timestamp_ntz, status string"

CARD_INSTANCE_SCHEMA = """
    id bigint, card_id bigint, creation_date timestamp_ntz, activation_date timestamp_ntz,
    deactivation_date timestamp_ntz, status string, deactivation_reason string
"""

CARD_INSTANCE_SHIPPING_SCHEMA = (
    "card_instance_id bigint, status string, creation_date timestamp_ntz"
)

TRANSACTION_SCHEMA = """
    id bigint, card_id bigint, merchant_name string, status string, transaction_amount double,
    transaction_currency string, tx_date timestamp_ntz
"""


def page_entries_type(address_type: str = "string") -> str:
    """Return the DDL type of the ledger transactions listed on a feed page."""
    return f"""array<struct<
        fee: bigint, block_time: bigint, block_height: bigint, outputs_value: bigint,
        inputs: array<struct<prev_addresses: array<{address_type}>>>,
        outputs: array<struct<addresses: array<{address_type}>>>
    >>"""


TABLE_SCHEMAS = {
    "card": CARD_SCHEMA,
    "card_instance": CARD_INSTANCE_SCHEMA,
    "card_instance_shipping": CARD_INSTANCE_SHIPPING_SCHEMA,
    "card_instance_updates": f"update_id bigint, exported_at timestamp_ntz, {CARD_INSTANCE_SCHEMA}",
    "card_transactions": TRANSACTION_SCHEMA,
    "csv_lines": "drop_id bigint, file_name string, line_no bigint, line_text string",
    "usd_rates": "symbol string, dollar double",
    "rate_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
    "block_pages": f"""
        fetch_id bigint, fetched_at timestamp_ntz, requested_page int, page int, page_total int,
        txs {page_entries_type()}
    """,
    "page_amounts": """
        fetch_id bigint,
        entries array<struct<input_amounts: array<bigint>, output_amounts: array<bigint>>>
    """,
    "page_acks": "fetch_id bigint, acked_at timestamp_ntz, total_processed int",
    "feed_responses": """
        response_id bigint, fetched_at timestamp_ntz, requested_page int, http_status int,
        body string
    """,
}

# Feed pages without the address lists, which account for nearly all of their size.
PAGE_NUMERIC_SCHEMA = """
    fetch_id bigint, fetched_at timestamp_ntz, page int, page_total int,
    txs array<struct<fee: bigint, block_time: bigint, block_height: bigint, outputs_value: bigint>>
"""

CARD_TABLES = ("card", "card_instance", "card_instance_shipping", "card_transactions")

# Schemas of the card issuer's CSV exports, keyed by file stem.
EXPORT_SCHEMAS = {
    "card": CARD_SCHEMA,
    "card_instance": CARD_INSTANCE_SCHEMA,
    "card_instance_shipping": CARD_INSTANCE_SHIPPING_SCHEMA,
    "transactions": TRANSACTION_SCHEMA,
}
