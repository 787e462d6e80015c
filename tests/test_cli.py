import pytest

from flowtally.cli import main
from flowtally.functions.periods import DAILY, HOURLY
from tests.support import assert_activity_equal, assert_rows_equal
from tests.worked_ledger import EXPECTED_DAILY_ROWS, HOUR, EXPECTED_HOURLY_ROWS, RATES


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def test_catch_up_and_report(spark, run, worked, store, tmp_path, capsys):
    run(f"catch-up --input {worked.root} --store {store.root} --now 2024-10-04T01:30")
    run(f"summary --store {store.root}")
    assert "balance_snapshot" in capsys.readouterr().out

    output_dir = tmp_path / "result"
    run(
        f"report total_tvl --store {store.root} --native --start 0 --end 999999 "
        f"--output {output_dir} --format json"
    )
    assert spark.read.json(str(output_dir)).first().asDict() == {
        "period": HOUR + 1,
        "balance": 3_500_000_000,
        "usd_balance": 70.0,
        "decimals": 9,
    }


def test_backfill_and_refresh(run, worked, store):
    run(f"backfill daily --input {worked.root} --store {store.root}")
    run(f"refresh hourly --historic-rates --input {worked.root} --store {store.root}")
    assert_activity_equal(store.activity(DAILY).read(), EXPECTED_DAILY_ROWS)
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_HOURLY_ROWS)


def test_stream(run, worked, store):
    run(f"stream latest-rates --input {worked.root} --store {store.root}")
    assert_rows_equal(store.current_rates.read().select("pair", "rate"), RATES)


def test_run_plan(run, worked, capsys):
    run(f"run tvl_coverage --input {worked.root}")
    assert "self_issued" in capsys.readouterr().out


def test_report_fails_until_catalog_is_upserted(run, worked, store, capsys):
    with pytest.raises(SystemExit):
        run(f"report asset_catalog --store {store.root}")
    assert "no catalogue" in capsys.readouterr().err
    run(f"run upsert_metadata --input {worked.root} --set store_dir={store.root}")
    capsys.readouterr()
    run(f"report asset_catalog --store {store.root}")
    assert "NOPRICE" in capsys.readouterr().out


def test_plan_parameters_accept_timestamps(run, worked, capsys):
    run(f"run balance_snapshot --input {worked.root} --set now=2024-10-04T00:30")
    assert str(HOUR) in capsys.readouterr().out


def test_invalid_parameter_prints_error(run, store, capsys):
    with pytest.raises(SystemExit):
        run(f"report top_agents --store {store.root} --metric amount_in")
    assert "metric must be one of" in capsys.readouterr().err
