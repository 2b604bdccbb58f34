"""Test that purging cancelled cards physically deletes their rows and resumes after interruption."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.purge import CardStore
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_dataframe,
    make_card_instance,
    make_transaction,
    make_shipment,
)

DAY = date(2025, 1, 1)

# Card 1 was cancelled 366 days before DAY; card 2 only 365 days before.
TABLES = {
    "card": [{"id": 1}, {"id": 2}],
    "card_instance": [
        make_card_instance(n, n, "2023-01-01", ended=f"2024-01-0{n}") for n in (1, 2)
    ],
    "card_instance_shipping": [make_shipment(n, "2023-01-02") for n in (1, 2)],
    "card_transactions": [make_transaction(n, "2023-02-01", card_id=n) for n in (1, 2)],
}


@pytest.fixture
def store(spark, tmp_path):
    card_store = CardStore(spark, str(tmp_path))
    card_store.load(
        *[make_dataframe(spark, name, rows) for name, rows in TABLES.items()]
    )
    return card_store


def test_purge_removes_rows_from_all_parquet_files(store, tmp_path):
    store.erase_cancelled(DAY)
    id_columns = [
        pq.ParquetFile(file).read()[0] for file in tmp_path.rglob("part-*.parquet")
    ]
    assert [row_id.as_py() for column in id_columns for row_id in column] == [2] * 4


def test_purge_resumes_after_interruption_and_reports_leftover_folders(
    spark, store, tmp_path
):
    with patch.object(store.tables["card"], "replace", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            store.erase_cancelled(DAY)
    resumed_store = CardStore(spark, str(tmp_path))
    resumed_store.erase_cancelled(DAY)
    assert_same_rows(
        resumed_store.monthly_counts().drop("row_month"), [(name, 1) for name in TABLES]
    )
    assert [folder.split("/")[-2] for folder in resumed_store.leftovers()] == [
        "card",
        "card_instance",
    ]
