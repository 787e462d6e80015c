"""Estimate prices for unquoted tokens from the exchanges that agents make."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from flowtally.functions.assets import units_per_token
from flowtally.functions.columns import named
from flowtally.operators.catalog import enrich_with_metadata
from flowtally.operators.joins import hot_keys, join_skewed, union_all
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

# Candidate prices within this factor of the weighted median are inliers.
_PRICE_TOLERANCE = 1.5

# Support thresholds: a price is thin below the first and fully supported from the second.
_THIN, _AMPLE = 2, 8


def exchange_ratios(legs: DataFrame, max_fee: int) -> DataFrame:
    """Compute the median log exchange rate, in `other` units per `asset` unit, in both directions.

    An exchange is a non-bounced response with a net inflow of one asset and a net outflow of one
    other. Native amounts up to `max_fee` are treated as the call fee and ignored.
    `spread` is the interquartile range of the log rates.
    """
    net_flows = (
        legs.where("bounced = 0")
        .groupBy("aa_response_id", "asset")
        .agg(*named(net="sum(if(direction = 'in', amount, -amount))"))
        .where(f"abs(net) > if(asset IS NULL, {max_fee:d}, 0)")
    )
    side = "struct(net, asset)"
    exchanges = (
        net_flows.groupBy("aa_response_id")
        .agg(*named(assets="count(*)", got=f"max({side})", gave=f"min({side})"))
        .where("assets = 2 AND got.net > 0 AND gave.net < 0")
        .selectExpr(
            """stack(2, got.asset, gave.asset, ln(-gave.net / got.net),
                        gave.asset, got.asset, ln(-got.net / gave.net)) AS (asset, other, ratio)"""
        )
    )
    quartiles = "percentile_approx(ratio, array(0.25, 0.5, 0.75), 1000)"
    return (
        exchanges.groupBy("asset", "other")
        .agg(*named(exchanges="count(*)", q=quartiles))
        .selectExpr(
            "asset", "other", "exchanges", "q[1] AS log_ratio", "q[2] - q[0] AS spread"
        )
    )


def _estimate_prices(ratios: DataFrame, priced: DataFrame, hot: list[int]) -> DataFrame:
    """Price each unpriced token from the weighted median of the prices its priced partners imply.

    A candidate price is weighted by its exchange count, discounted by its spread and capped at the
    partner's own `support`. The inliers around the median determine the token's price and support.
    """
    unpriced = join_skewed(ratios, priced.select("asset"), "asset", how="anti", hot=hot)
    partners = priced.selectExpr("asset AS other", "log_price", "support", "hops")
    candidates = join_skewed(
        unpriced, partners, "other", how="inner", hot=hot
    ).selectExpr(
        "*",
        "log_price + log_ratio AS offer",
        "least(exchanges / (1 + spread), support) AS weight",
    )
    window = "PARTITION BY asset"
    is_past_half = (
        f"2 * sum(weight) OVER ({window} ORDER BY offer) >= sum(weight) OVER ({window})"
    )
    inlier_weight = f"if(abs(offer - median) <= ln({_PRICE_TOLERANCE}), weight, 0)"
    return (
        candidates.selectExpr("*", f"{is_past_half} AS past_half")
        .selectExpr("*", f"min(if(past_half, offer, NULL)) OVER ({window}) AS median")
        .groupBy("asset")
        .agg(
            *named(
                log_price=f"sum({inlier_weight} * offer) / sum({inlier_weight})",
                support=f"sum({inlier_weight}) * sum({inlier_weight}) / sum(weight)",
                main=f"max(struct({inlier_weight}, other, hops, spread))",
                partners="count(*)",
                exchanges="sum(exchanges)",
            )
        )
        .selectExpr(
            "*", "main.hops + 1 AS hops", "main.other AS priced_via", "main.spread"
        )
        .drop("main")
    )


def implied_token_prices(
    legs: DataFrame, pricing: CurrentPricing, max_fee: int = 10_000
) -> DataFrame:
    """Estimate `usd_price` per whole token for unquoted tokens linked to a quoted one by exchanges.

    Prices propagate from quoted assets, best supported first, so that an outlier exchange cannot
    price a token that has stronger evidence one hop further away. `priced_via` is the partner with
    the highest weight, and `hops` is the distance to a quote. `support` approximates the number of
    exchanges consistent with the price; prices with low support are flagged as `thin`.
    """
    ratios = scratch_table(exchange_ratios(legs, max_fee))
    hot_assets = hot_keys(ratios, "asset")
    priced = scratch_table(
        pricing.with_unit_price(ratios.select("asset").distinct())
        .where("unit_price > 0")
        .selectExpr(
            "asset",
            "ln(unit_price) AS log_price",
            "double('inf') AS support",
            "0 AS hops",
        )
    )
    while True:
        estimates, metrics = scratch_table_with_metrics(
            _estimate_prices(ratios, priced, hot_assets), best="max(support)"
        )
        min_support = max(
            tier for tier in (0, _THIN, _AMPLE) if tier <= (metrics["best"] or 0)
        )
        priced = union_all(priced, estimates.where(f"support >= {min_support}"))
        if metrics["best"] is None:
            break
    return enrich_with_metadata(priced.where("hops > 0"), pricing.metadata).select(
        "asset",
        "symbol",
        "decimals",
        *named(usd_price=exp("log_price") * units_per_token("decimals")),
        "hops",
        "priced_via",
        "partners",
        "exchanges",
        "spread",
        "support",
        *named(thin=f"support < {_THIN}"),
    )
