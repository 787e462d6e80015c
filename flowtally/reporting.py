"""Run the ten reports using only the tables in a store."""

from collections.abc import Callable
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame

from flowtally.functions.periods import HOURLY
from flowtally.operators import catalog, reports
from flowtally.sources.inputs import InputError
from flowtally.sources.store import Store

REPORTS = {
    "address_activity": reports.address_activity,
    "address_tvl": reports.address_tvl,
    "total_tvl": reports.total_tvl,
    "total_activity": reports.total_activity,
    "top_agents": reports.top_agents,
    "top_agents_by_tvl": reports.top_agents_by_tvl,
    "top_agents_combined": reports.top_agents_combined,
    "top_assets_by_tvl": reports.top_assets_by_tvl,
    "top_assets_by_inflow": reports.top_assets_by_inflow,
    "asset_catalog": catalog.asset_catalog,
}


def validate_keyword_arguments(function: Callable, *args: Any, **kwargs: Any) -> None:
    """Raise `ValueError` if user-supplied arguments do not match the function's signature."""
    try:
        signature(function).bind(*args, **kwargs)
    except TypeError as error:
        raise ValueError(f"{function.__name__}: {error}") from error


def run_report(store: Store, name: str, **parameters: Any) -> DataFrame:
    """Run a report, passing in the stored tables named in its signature.

    Raises `ValueError` for an unknown report, and for parameters that are missing, unexpected or
    out of range.
    """
    if name not in REPORTS:
        raise ValueError(f"report must be one of {', '.join(REPORTS)}, got {name!r}")
    report = REPORTS[name]
    stored_tables = {
        "activity": store.activity(parameters.get("grain", HOURLY)),
        "snapshots": store.snapshots,
        "metadata": store.catalog,
    }
    tables = {
        param: stored_tables[param].read()
        for param in stored_tables.keys() & signature(report).parameters
    }
    validate_keyword_arguments(report, **tables, **parameters)
    result = report(**tables, **parameters)
    if "metadata" in tables and not store.catalog.is_written():
        raise InputError(
            "the store has no catalogue yet; catch-up or upsert_metadata adds one"
        )
    return result
