"""Test that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyworks.ledger.queries import (
    approx_active_addresses,
    approx_fee_quantiles,
    approx_hot_addresses,
)
from tallyworks.ledger.sketches import ActiveAddresses
from tallyworks.sources.tables import read_table
from tests.support.brute_force import clean, records
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Include the large dataset, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def get_block_date(record: dict) -> date:
    return date(1970, 1, 1) + timedelta(record["block_time"] // 86_400)


def test_fee_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    fees_by_day = defaultdict(list)
    for record in records(data_dir):
        if record["fee"] is not None and record["block_time"] is not None:
            fees_by_day[get_block_date(record)].append(record["fee"])
    actual = collect_rows(approx_fee_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(day, len(fees_by_day[day])) for day in fees_by_day],
    )
    for day, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in fees_by_day[day]
            assert (
                sum(fee < quantile for fee in fees_by_day[day])
                <= (probability + 0.005) * n + 1
            )
            assert (
                sum(fee <= quantile for fee in fees_by_day[day])
                >= (probability - 0.005) * n - 1
            )


def test_hot_addresses_include_heavy_hitters_and_exclude_rare_addresses(
    spark, data_dir
):
    exact_counts = Counter(
        a for r in records(data_dir) for a in r["senders"] | r["receivers"]
    )
    estimates = dict(collect_rows(approx_hot_addresses(spark, data_dir)))
    error_bound = exact_counts.total() / 1000
    assert {
        address for address in exact_counts if exact_counts[address] >= 2 * error_bound
    } <= estimates.keys()
    for address, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[address])
            <= error_bound
            <= exact_counts[address]
        )


def test_active_address_estimates_are_within_tolerance_per_period(spark, data_dir):
    addresses_by_period = defaultdict(set)
    for page in read_rows(data_dir, "block_pages"):
        for record in map(clean, page["txs"] or []):
            addresses = {
                a.rstrip()
                for a in record["input_addresses"] + record["output_addresses"]
            }
            if addresses and record["block_time"] is not None:
                day = get_block_date(record)
                for period in [
                    ("day", day),
                    ("month", day.replace(day=1)),
                    ("all", None),
                ]:
                    addresses_by_period[period] |= addresses
    actual = collect_rows(approx_active_addresses(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], addresses_by_period)
    assert all(
        is_within_tolerance(n, len(addresses_by_period[grain, start]), 0.05, 2)
        for grain, start, n in actual
    )


def test_daily_sketches_do_not_double_count_overlapping_loads(
    spark, awkward_dir, tmp_path
):
    pages_df = read_table(spark, awkward_dir, "block_pages")
    sketches = ActiveAddresses(spark, str(tmp_path))
    sketches.add(pages_df.filter(F.col("fetch_id") > 100))
    sketches.add(pages_df.filter(F.col("fetch_id") < 200))
    assert_same_rows(
        sketches.estimates(), collect_rows(approx_active_addresses(spark, awkward_dir))
    )
