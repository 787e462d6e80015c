"""Maintain a store of ledger statistics, and query it or the raw tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, TIMEFRAMES
from flowtally.jobs.activity import backfill_activity, refresh_activity
from flowtally.jobs.block_sums import refresh_block_sums
from flowtally.jobs.catch_up import catch_up, store_summary
from flowtally.jobs.ingest import compact_ledger, ingest
from flowtally.jobs.rates import refresh_rate_intervals
from flowtally.jobs.statements import agent_statement
from flowtally.operators.valuation import CurrentPricing, IntervalPricing
from flowtally.plans import (
    activity,
    agents,
    balances,
    catalog,
    estimates,
    network,
    operations,
    reports,
    requests,
    streams,
    users,
)
from flowtally.reporting import REPORTS, validate_keyword_arguments, run_report
from flowtally.service import get_last_cycle, run_service
from flowtally.session import build_session
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store
from flowtally.streaming.activity import start_activity, start_top_agents
from flowtally.streaming.intake import start_ledger, start_rate_intervals
from flowtally.streaming.legs import start_flow_legs
from flowtally.streaming.live import start_live
from flowtally.streaming.rates import start_latest_rates
from flowtally.streaming.tvl import start_total_tvl
from flowtally.streaming.users import start_new_users
from flowtally.streaming.windows import start_activity_windows

_PLAN_MODULES = (
    activity,
    agents,
    balances,
    catalog,
    estimates,
    network,
    operations,
    reports,
    requests,
    streams,
    users,
)

PLANS = {
    name: function
    for module in _PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "live": start_live,
    "ledger": start_ledger,
    "rate-intervals": start_rate_intervals,
    "activity-hourly": partial(start_activity, grain=HOURLY),
    "activity-daily": partial(start_activity, grain=DAILY),
    "top-agents": start_top_agents,
    "flow-legs": start_flow_legs,
    "activity-windows": partial(start_activity_windows, grain=HOURLY),
    "latest-rates": start_latest_rates,
    "total-tvl": start_total_tvl,
    "new-users": start_new_users,
}

_REPORT_PARAMETERS = (
    "address",
    "metric",
    "asset",
    "start",
    "end",
    "period",
    "limit",
    "now",
)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.format(args.format).option("header", "true").save(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    return Inputs(
        spark, args.input, dict(location.split("=", 1) for location in args.location)
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    catch_up(_inputs(spark, args), Store(spark, args.store), args.now)


def _poll_forever(pause_seconds: float) -> Iterator[None]:
    while True:
        yield None
        sleep(pause_seconds)


def _service(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    times = args.at or ([None] if args.pause is None else _poll_forever(args.pause))
    run_service(
        _inputs(spark, args),
        store,
        times,
        args.first_cycle or get_last_cycle(store) + 1,
    )


def _cycle_log(spark: SparkSession, args: argparse.Namespace) -> None:
    log_df = Store(spark, args.store).cycle_log.read()
    _output_result(log_df.orderBy("cycle", "series", ascending=[False, True]), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    ingest(_inputs(spark, args).ledger(), store, args.number, args.buckets)
    compact_ledger(store)


def _statement(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        agent_statement(Store(spark, args.store), args.address, args.start, args.end),
        args,
    )


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in Store(spark, args.store).leftovers():
        print(path)


def _summary(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(store_summary(Store(spark, args.store)), args)


def _update_activity(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    inputs = _inputs(spark, args)
    store = Store(spark, args.store)
    ledger = inputs.ledger()
    grain = TIMEFRAMES[args.timeframe]
    if args.historic_rates:
        metadata_df = inputs.table("asset_metadata")
        refresh_rate_intervals(inputs.table("rate_history"), store)
        pricing = IntervalPricing.stored(store, metadata_df)
    else:
        pricing = CurrentPricing.read(inputs)
    job(ledger, pricing, store, grain)
    refresh_block_sums(store, grain)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_fn = STREAMS[args.job]
    if args.job == "activity-windows":
        if args.delay is None:
            raise ValueError("activity-windows needs a --delay")
        start_fn = partial(start_fn, delay=timedelta(minutes=args.delay))
    start_fn(
        _inputs(spark, args), Store(spark, args.store), every=args.every
    ).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = {
        name: value for name, value in vars(args).items() if name in _REPORT_PARAMETERS
    }
    if "timeframe" in args:
        parameters["grain"] = TIMEFRAMES[args.timeframe]
    _output_result(
        run_report(Store(spark, args.store), args.report, **parameters), args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    plan, kwargs = PLANS[args.plan], dict(args.set)
    validate_keyword_arguments(plan, spark, args.input, **kwargs)
    _output_result(plan(spark, args.input, **kwargs), args)


def _keyword(setting: str) -> tuple[str, int | datetime | str]:
    """Parse NAME=VALUE, where VALUE is an integer, ISO timestamp (UTC by default) or string."""
    name, value = setting.split("=", 1)
    with suppress(ValueError):
        return name, int(value)
    with suppress(ValueError):
        timestamp = datetime.fromisoformat(value)
        return name, timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return name, value


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("report", choices=REPORTS)
    add_option = partial(parser.add_argument, default=argparse.SUPPRESS)
    add_option("--address", help="the agent")
    add_option("--metric", help="the column to rank agents by")
    add_option("--asset", help="a token's id or symbol (default: all assets)")
    add_option(
        "--native",
        dest="asset",
        action="store_const",
        const=None,
        help="the native coin",
    )
    add_option("--timeframe", choices=TIMEFRAMES)
    add_option("--start", type=int, help="first epoch hour or day")
    add_option("--end", type=int, help="last epoch hour or day")
    add_option("--period", type=int, help="one epoch hour (default: the previous one)")
    add_option("--limit", type=int, help="length of a leaderboard")
    add_option(
        "--now", type=datetime.fromisoformat, help="the clock (default: the system's)"
    )


def _add_service_arguments(parser: argparse.ArgumentParser) -> None:
    schedule_group = parser.add_mutually_exclusive_group()
    schedule_group.add_argument(
        "--pause", type=float, help="run on, with these seconds between cycles"
    )
    schedule_group.add_argument(
        "--at",
        type=datetime.fromisoformat,
        action="append",
        help="run a cycle on what there was at this time (default: one cycle on all input)",
    )
    parser.add_argument(
        "--first-cycle", type=int, help="its number; logged cycles are skipped"
    )


def _build_parser() -> argparse.ArgumentParser:
    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument("--input", required=True, help="folder of input tables")
    source_opts = argparse.ArgumentParser(add_help=False, parents=[input_opts])
    source_opts.add_argument(
        "--location",
        action="append",
        default=[],
        metavar="TABLE=PLACE",
        help="where a table lies instead: a path, table:NAME, or for ledger a store",
    )
    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument("--store", required=True, help="folder of stored tables")
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    output_opts.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    update_parser = add_command(
        "catch-up",
        _catch_up,
        "bring the whole store up to date",
        source_opts,
        store_opts,
    )
    update_parser.add_argument("--now", type=datetime.fromisoformat, help="the clock")
    ingest_parser = add_command(
        "ingest",
        _ingest,
        "add one instalment to the stored ledger",
        source_opts,
        store_opts,
    )
    ingest_parser.add_argument(
        "number", type=int, help="from 0; a number that is stored already is skipped"
    )
    ingest_parser.add_argument(
        "--buckets", type=int, help="of a new ledger (default: shuffle partitions)"
    )
    add_command(
        "summary", _summary, "describe what the store holds", store_opts, output_opts
    )
    add_command(
        "leftovers",
        _leftovers,
        "list the folders that no table needs any more",
        store_opts,
    )

    _add_service_arguments(
        add_command(
            "service", _service, "keep the store current", source_opts, store_opts
        )
    )
    add_command(
        "log",
        _cycle_log,
        "show what the service's cycles changed",
        store_opts,
        output_opts,
    )

    for name, job, summary in (
        (
            "backfill",
            backfill_activity,
            "rebuild one activity table from the whole ledger",
        ),
        ("refresh", refresh_activity, "add new responses to one activity table"),
    ):
        update_parser = add_command(
            name, partial(_update_activity, job), summary, source_opts, store_opts
        )
        update_parser.add_argument("timeframe", choices=TIMEFRAMES)
        update_parser.add_argument(
            "--historic-rates", action="store_true", help="price as of each period"
        )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job", source_opts, store_opts
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '1 minute' (default: drain the input and stop)"
    )
    stream_parser.add_argument(
        "--delay", type=int, help="minutes that activity-windows waits for legs"
    )

    _add_report_arguments(
        add_command("report", _report, "report from the store", store_opts, output_opts)
    )

    statement_parser = add_command(
        "statement", _statement, "one agent's stored statement", store_opts, output_opts
    )
    statement_parser.add_argument("address")
    statement_parser.add_argument(
        "--start", type=int, required=True, help="first epoch day"
    )
    statement_parser.add_argument(
        "--end", type=int, required=True, help="last epoch day"
    )

    run_parser = add_command(
        "run",
        _run,
        "run a ready-made analysis on the input tables",
        input_opts,
        output_opts,
    )
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument(
        "--set",
        type=_keyword,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword of the plan, such as store_dir=/data/stats or cutoff=2025-01-06",
    )
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in PLANS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowtally").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(), args)
    except ValueError as error:
        parser.exit(2, f"flowtally: {error}\n")
