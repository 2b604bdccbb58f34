"""Test Base58Check validation on known, corrupted and random addresses."""

from random import Random

from pyspark.sql import functions as F

from tallyworks.functions.addresses import inspect_address, filter_valid_addresses
from tests.support.brute_force import is_valid
from tests.support.compare import collect_rows
from tests.support.tables import address_of

# The publicly known address from the genesis block.
VALID_ADDRESS = "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"

EXPECTED_VERDICTS = {
    VALID_ADDRESS: "valid",
    VALID_ADDRESS + " \t\n\x1c ": "valid",
    "3QJmnh": "valid",
    VALID_ADDRESS[1:]: "bad_checksum",
    VALID_ADDRESS[:-1] + "b": "bad_checksum",
    VALID_ADDRESS.replace("P", "p"): "bad_checksum",
    "1111": "bad_checksum",
    " " + VALID_ADDRESS: "bad_symbol",
    VALID_ADDRESS + "​": "bad_symbol",
    "bc1qar0srrr7xfkvy5l643lydnw9re59gtzzwf5mdq": "bad_symbol",
    "no_address": "bad_symbol",
    "é": "bad_symbol",
    "111": "too_short",
    "zzzz": "too_short",
    " ": "too_short",
    "": "too_short",
    None: None,
}


def inspect_addresses(spark, addresses) -> list[dict | None]:
    df = spark.createDataFrame([(address,) for address in addresses], "address string")
    return [
        result
        for (result,) in collect_rows(df.select(inspect_address(F.col("address"))))
    ]


def test_inspect_address_returns_expected_verdicts(spark):
    results = inspect_addresses(spark, EXPECTED_VERDICTS)
    assert [result and result["verdict"] for result in results] == list(
        EXPECTED_VERDICTS.values()
    )


def test_payloads_of_varying_length_round_trip(spark):
    rng = Random(2)
    payloads = [
        bytes(size % 4) + rng.randbytes(size) for size in [*range(80), 200, 500]
    ]
    payloads += [byte * size for byte in (b"\0", b"\xff") for size in range(24, 32)]
    results = inspect_addresses(spark, map(address_of, payloads))
    assert [result["payload"] for result in results] == payloads


def test_long_input_is_validated_without_truncation(spark):
    results = inspect_addresses(spark, ["z" * 200_000, "z" * 200_000 + "0"])
    assert [result["verdict"] for result in results] == ["bad_checksum", "bad_symbol"]


def test_filter_preserves_order_duplicates_and_formatting(spark):
    rng = Random(4)
    rows = [
        [
            rng.choices(list(EXPECTED_VERDICTS), k=rng.randrange(6))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame([(row,) for row in rows], "lists array<array<string>>")
    filtered_rows = collect_rows(
        df.select(
            filter_valid_addresses(F.col("lists")),
            filter_valid_addresses(F.col("lists"), trim=True),
        )
    )
    for row, (untrimmed, trimmed) in zip(rows, filtered_rows, strict=True):
        assert untrimmed == [list(filter(is_valid, addresses)) for addresses in row]
        assert trimmed == [
            [address.rstrip() for address in addresses] for addresses in untrimmed
        ]
