"""Sample report requests for the synthetic ledger and their expected results."""

from tests.support import at
from tests.worked_ledger import DAY, HOUR, START, TABLES

_ALL_ASSETS = object()


def _make_request(
    report,
    metric=None,
    address=None,
    asset=_ALL_ASSETS,
    timeframe=None,
    span=None,
    limit=None,
):
    asset_filter = (False, None) if asset is _ALL_ASSETS else (True, asset)
    start, end = span or (None, None)
    return (
        at(START + 7200),
        report,
        metric,
        address,
        *asset_filter,
        timeframe,
        start,
        end,
        None,
        limit,
    )


REQUESTS = [
    (request_id, *request)
    for request_id, request in enumerate(
        [
            _make_request(
                "address_activity", address="A", asset="TOKEN", span=(0, HOUR)
            ),
            _make_request(
                "address_tvl", address="A", asset=None, span=(HOUR, HOUR + 1)
            ),
            _make_request(
                "total_activity", asset="raw", timeframe="daily", span=(DAY, DAY)
            ),
            _make_request("total_tvl", timeframe="daily", span=(HOUR, HOUR + 9)),
            _make_request(
                "top_agents",
                "triggers_count",
                timeframe="Daily",
                span=(0, 999_999),
                limit=2,
            ),
            _make_request("top_agents_by_tvl", asset=None, limit=1),
            _make_request(
                "top_agents_combined",
                "usd_amount_out",
                timeframe="daily",
                span=(DAY, DAY),
            ),
            _make_request("top_assets_by_tvl", limit=5000),
            _make_request("top_assets_by_inflow", limit=1),
            _make_request("asset_catalog"),
            _make_request("Top_agents"),
            _make_request("top_agents", "usd_balance", limit=-1),
            _make_request("total_tvl", span=(HOUR, None)),
            _make_request("asset_catalog", limit=-1),
        ],
        start=1,
    )
]

EXPECTED_RESULTS = {
    (1, "address_activity"): [
        (HOUR, "A", "tok", 0, 400, 0.0, 2.0, 2, 0, 1, 2, "TOKEN")
    ],
    (2, "address_tvl"): [(HOUR + 1, "A", None, 3_000_000_000, 60.0, 9, "GBYTE")],
    (3, "total_activity"): [(DAY, 0, 3, 0.0, 6.0, 1, 0, 1, None)],
    (4, "total_tvl"): [(HOUR + 1, None, 76.0, None)],
    (5, "top_agents"): [(1, "A", 77.0, 9.8, 8, 1, 5), (2, "B", 1.5, 0.0, 1, 0, 1)],
    (6, "top_agents_by_tvl"): [
        (1, HOUR + 1, "A", 3_000_000_000, 60.0, 9),
        (2, HOUR + 1, "E", 500_000_000, 10.0, 9),
        (3, HOUR + 1, "B", 0, 0.0, 9),
    ],
    (7, "top_agents_combined"): [
        (1, "A", 77.0, 9.8, 8, 1, 4, 61.0),
        (2, "E", 0.0, 0.0, 0, 0, 0, 10.0),
        (3, "D", 0.0, 0.0, 0, 0, 0, 5.0),
        (4, "B", 1.5, 0.0, 1, 0, 1, 0.0),
    ],
    (8, "top_assets_by_tvl"): [
        (1, HOUR + 1, None, 3_500_000_000, 70.0, 9, "GBYTE"),
        (2, HOUR + 1, "own", 5, 5.0, 0, "SHARE"),
        (3, HOUR + 1, "tok", 200, 1.0, 2, "TOKEN"),
        (4, HOUR + 1, "nop", 5000, None, 4, "NOPRICE"),
    ],
    (9, "top_assets_by_inflow"): [(1, HOUR + 1, None, 2_000_000_000, 40.0, 9, "GBYTE")],
    (10, "asset_catalog"): TABLES["asset_metadata"],
}

EXPECTED_SUMMARY = [
    (1, "ok", 1, 0.0, None),
    (2, "ok", 1, 60.0, None),
    (3, "ok", 1, 0.0, None),
    (4, "ok", 1, 76.0, None),
    (5, "ok", 2, 78.5, "A"),
    (6, "ok", 3, 70.0, "A"),
    (7, "ok", 4, 78.5, "A"),
    (8, "ok", 4, 76.0, None),
    (9, "ok", 1, 40.0, None),
    (10, "ok", 3, None, None),
    (11, "unknown_report", None, None, None),
    (12, "unknown_metric", None, None, None),
    (13, "missing_range", None, None, None),
    (14, "negative_limit", None, None, None),
]
