"""Test the card batch job and the CLI on synthetic CSV files."""

from io import BytesIO

import pytest

from tallyworks import cli
from tallyworks.plans import card_batch, user_sql
from tallyworks.rates import replies
from tallyworks.sinks.catalog import read_published
from tallyworks.sources.csv_exports import read_export_folder
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import write_to_inbox, entry, page, write_tables

FILES = {
    "card.csv": ["id,creation_date,status", "1,2024-01-01 09:00:00,ACTIVE", "2,,"],
    "card_instance.csv": [
        "id,card_id,creation_date,activation_date,deactivation_date,status,deactivation_reason",
        "10,1,2024-01-02 00:00:00,2024-01-08 00:00:00,2024-02-01 00:00:00,damaged,damaged",
    ],
    "card_instance_shipping.csv": [
        "status,CARD_INSTANCE_ID,creation_date,carrier",
        "shipped,10,2024-01-03 00:00:00,by hand",
    ],
    "transactions.csv": [
        "id,card_id,merchant_name,status,transaction_amount,transaction_currency,tx_date",
        '1,1," Say ""hi"", é",completed,10.5,EUR,2024-01-20 00:00:00',
        '1,1," Say ""hi"", é",completed,10.5,EUR,2024-01-20 00:00:00',
        '2,2," Say ""hi"", é",completed,30,USD,2024-01-21 00:00:00',
        "3,2,,declined,99,USD,",
    ],
    "rates.json": ['{"base": "USD",', '"rates": {"USD": 1, "EUR": 0.5}}'],
}


def export(folder, **overrides: list[str] | None) -> str:
    """Write the sample files. Overrides replace a file's lines by stem; None omits the file."""
    folder.mkdir()
    files = {
        name: overrides.get(name.partition(".")[0], lines)
        for name, lines in FILES.items()
    }
    for name, lines in files.items():
        if lines is not None:
            (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("card_batch")
    card_batch.run(spark, export(folder / "in"), str(folder / "out"))
    return str(folder / "out")


@pytest.mark.parametrize(
    "line",
    [
        "4,1,Shop,completed,1,USD",
        "4,1,Shop,completed,1,USD,2024-01-20 00:00:00,more",
        "4,1,Shop,completed,one,USD,2024-01-20 00:00:00",
        "4,1,Shop,completed,1,USD,2024-02-30 00:00:00",
        '4,1,"Sh"op",completed,1,USD,2024-01-20 00:00:00',
        '4,1,Sh"op,completed,1,USD,2024-01-20 00:00:00',
        "4,1,Shop,completed,NaN,USD,2024-01-20 00:00:00",
    ],
)
def test_malformed_line_fails_run_and_leaves_reports_unchanged(
    spark, reports, tmp_path, line
):
    export_dir = export(
        tmp_path / "in", transactions=[FILES["transactions.csv"][0], line]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        card_batch.run(spark, export_dir, reports)
    assert read_published(spark, "top_spenders", reports).count() == 2


@pytest.mark.parametrize("line", ['1,b"c', '1,b"', '1,"b', "1", "1,b,c"])
def test_malformed_line_fails_query_that_reads_no_columns(spark, tmp_path, line):
    (tmp_path / "things.csv").write_text(f'id,name\n2,"two\nlines"\n{line}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        user_sql.query_csv_folder(
            spark, str(tmp_path), "SELECT 1 FROM things", multiline=True
        )


def test_missing_file_and_invalid_rate_errors_include_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="card_instance.csv"):
        card_batch.run(
            spark, export(tmp_path / "a", card_instance=None), str(tmp_path / "out")
        )
    for name, document in {
        "cut": '{"rates": {',
        "euro": '{"base": "EUR", "rates": {}}',
    }.items():
        with pytest.raises(ValueError, match="rates.json"):
            card_batch.run(
                spark, export(tmp_path / name, rates=[document]), str(tmp_path / "out")
            )


def test_rates_are_fetched_once_and_errors_omit_api_key(spark, tmp_path, monkeypatch):
    responses = [
        BytesIO(b'{"error": "quota"}'),
        BytesIO(b'{"rates": {"USD": 1, "EUR": 0.25}}'),
    ]
    monkeypatch.setattr(replies, "urlopen", lambda url, timeout: responses.pop())
    # The URL and API key are dummy values.
    url = "https://rates.example/latest?key=made-up"
    inputs = card_batch.read_inputs(
        spark, export(tmp_path / "in", rates=None), rates=url
    )
    assert_same_rows(inputs["usd_rates"], [("USD", 1.0), ("EUR", 0.25)])
    with pytest.raises(ValueError, match="^https://rates.example/latest is not"):
        replies.read_rate_document(spark, url)


def test_extra_files_load_as_tables_with_inferred_schema(spark, tmp_path):
    export_dir = export(tmp_path / "in")
    (tmp_path / "in" / "limits.csv").write_text("card_id,limit,name\n1,2.5,a\n")
    tables = read_export_folder(spark, export_dir)
    assert tables["limits"].dtypes == [
        ("card_id", "int"),
        ("limit", "double"),
        ("name", "string"),
    ]
    assert tables["card_instance_shipping"].dtypes[1] == ("card_instance_id", "bigint")


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_previews_card_batch_reports(command, tmp_path):
    stdout = command("card-batch", export(tmp_path / "in"), tmp_path / "out")
    assert all(name in stdout for name in card_batch.REPORTS) and "51.0" in stdout


def test_cli_runs_dependent_sql_statements(command, tmp_path):
    statements = {
        tmp_path / "in_dollars.sql": """SELECT transaction_amount / dollar AS usd
            FROM transactions JOIN usd_rates ON symbol = transaction_currency""",
        tmp_path / "all-dollars.sql": "SELECT sum(usd) FROM in_dollars",
    }
    for path, sql in statements.items():
        path.write_text(sql)
    assert "171.0" in command("sql", export(tmp_path / "in"), *statements)


def test_cli_runs_sql_folder_on_reports_without_stale_results(spark, command, tmp_path):
    export_dir = export(tmp_path / "in")
    sql_dir = tmp_path / "sql"
    sql_dir.mkdir()
    (sql_dir / "a_doubled.sql").write_text("SELECT 2 * (SELECT n FROM Z_Counted) AS n")
    for report, expected in [("card_lifecycle", 4), ("slow_cards", 2)]:
        sql = f"WITH a_doubled AS (SELECT * FROM {report}) SELECT count(*) AS n FROM a_doubled"
        (sql_dir / "z_counted.sql").write_text(sql)
        command("sql", export_dir, sql_dir, "--output", tmp_path / "out")
        assert collect_rows(spark.table("a_doubled")) == [(expected,)]


def test_cli_runs_sql_on_arbitrary_folder_with_external_rates(command, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "card.csv").write_text("unit,list.price\nEUR,21.25\n")
    (tmp_path / "latest.json").write_text('{"rates": {"EUR": 0.5}}')
    sql = (
        "SELECT `list.price` / dollar AS usd FROM card JOIN usd_rates ON symbol = unit"
    )
    (tmp_path / "prices.sql").write_text(sql)
    args = tmp_path / "in", tmp_path / "prices.sql", "--rates", tmp_path / "latest.json"
    assert "42.5" in command("sql", *args)


def test_cli_runs_streaming_job(command, tmp_path):
    inbox = write_to_inbox(
        tmp_path / "in", block_pages=[page(1, 1, [entry(5, 1234), entry(5, 1)])]
    )
    assert "618" in command("stream", "page_fees", inbox, tmp_path / "out")
    with pytest.raises(SystemExit, match="--rates"):
        command("stream", "card_spend", inbox, tmp_path / "spend")


def test_cli_backfills_history_once_then_processes_inbox(command, tmp_path):
    history = write_tables(tmp_path, block_pages=[page(1, 1, [entry(5, 1000)])])
    live_pages = [page(2, 1, [entry(5, 9)]), page(3, 2, [entry(5, 234)])]
    inbox = write_to_inbox(tmp_path / "in", block_pages=live_pages)
    args = "stream", "block_totals", inbox, tmp_path / "out"
    assert "1234|" in command(*args, "--history", history)
    with pytest.raises(ValueError, match="new output folder"):
        command(*args, "--history", history)
