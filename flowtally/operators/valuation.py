"""Convert amounts to USD at current or historical rates.

Rates, decimals and other asset attributes are first merged into one narrow table, so the input
rows need only a single `lookup` join.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, unix_seconds

from flowtally.functions.assets import quoted_assets, rate_pair
from flowtally.functions.columns import named
from flowtally.functions.money import unit_price, usd
from flowtally.functions.periods import HOURLY, period_start
from flowtally.operators.joins import (
    HotKeys,
    hot_keys,
    hot_keys_agg_expr,
    join_skewed,
    lookup,
    union_all,
)
from flowtally.operators.rates import rates_as_of_hour, rates_as_of_second
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import scratch_table
from flowtally.sources.store import Store

# Aggregate expression that detects hot assets. Pass its result to `Pricing.setting_apart`.
HOT_ASSETS_EXPR = hot_keys_agg_expr("asset")


@dataclass(frozen=True)
class Pricing(ABC):
    """Base class for USD valuation from whole-token rates and the decimals in asset metadata.

    Rows are priced as of the start of the epoch hour `at_hour`, which current pricing ignores.
    Each `details` table has one row per token, and its columns are added in the same join.
    """

    rates: DataFrame
    metadata: DataFrame
    hot_assets: HotKeys = ()

    def expecting(self, df: DataFrame) -> Self:
        """Return a copy that treats skewed tokens in `df` as hot join keys, like the native coin.

        Detection is lazy: `df` is scanned only if the price table is too large to broadcast.
        """
        return self.setting_apart(cache(partial(hot_keys, df, "asset")))

    def setting_apart(self, hot_assets: HotKeys) -> Self:
        """Return a copy with hot assets from `HOT_ASSETS_EXPR`, avoiding the `expecting` scan."""
        return replace(self, hot_assets=hot_assets)

    def during(self, first_hour: int, last_hour: int) -> Self:
        """Return equivalent pricing for an `at_hour` range, pruning rates where possible."""
        return self

    def prepared_for(self, df: DataFrame, at_hour: Column) -> Self:
        """Return pricing for only the assets and hours in `df`, precomputed where applicable."""
        return self.expecting(df)

    def _per_asset(self, *details: DataFrame) -> DataFrame:
        records = union_all(self.metadata.select("asset", "decimals"), *details)
        aggs = named(**{name: f"max({name})" for name in records.columns[1:]})
        return records.groupBy("asset").agg(*aggs) if details else records

    @abstractmethod
    def with_unit_price(
        self, df: DataFrame, at_hour: Column | None = None, *details: DataFrame
    ) -> DataFrame:
        """Add `unit_price`: USD per smallest unit of the row's asset, null if it is unpriced."""

    def value(
        self,
        df: DataFrame,
        amounts: Sequence[str],
        at_hour: Column | None = None,
        *details: DataFrame,
    ) -> DataFrame:
        """Add `usd_<amount>` for each amount column, rounded to cents."""
        usd_exprs = {f"usd_{amount}": usd(amount, "unit_price") for amount in amounts}
        return (
            self.with_unit_price(df, at_hour, *details)
            .withColumns(usd_exprs)
            .drop("unit_price")
        )


def _with_unit_price(assets: DataFrame) -> DataFrame:
    return assets.withColumn("unit_price", unit_price("rate")).drop("rate", "decimals")


class CurrentPricing(Pricing):
    """Pricing from a table with one current rate per pair."""

    @classmethod
    def read(cls, inputs: Inputs) -> "CurrentPricing":
        return cls(inputs.table("rates"), inputs.table("asset_metadata"))

    def with_unit_price(
        self, df: DataFrame, at_hour: Column | None = None, *details: DataFrame
    ) -> DataFrame:
        rates = self.rates.select(*named(asset=explode(quoted_assets("pair"))), "rate")
        return lookup(
            df,
            _with_unit_price(self._per_asset(rates, *details)),
            "asset",
            hot=self.hot_assets,
        )


@dataclass(frozen=True)
class HistoricPricing(Pricing):
    """Point-in-time pricing from the quote feed, reproducible regardless of when a job runs.

    The input is read twice, to find the required prices and to join them. If it is expensive to
    compute, materialize it first or precompute its prices with `prepared_for`.
    """

    prepared: DataFrame | None = None

    @classmethod
    def read(cls, inputs: Inputs) -> "HistoricPricing":
        return cls(inputs.table("rate_history"), inputs.table("asset_metadata"))

    def during(self, first_hour: int, last_hour: int) -> Self:
        starts_by_last_hour = col("valid_from") <= period_start(
            f"{last_hour:d}L", HOURLY
        )
        return replace(self, rates=self.rates.where(starts_by_last_hour))

    def prepared_for(self, df: DataFrame, at_hour: Column) -> Self:
        pricing = self.expecting(df)
        prices = pricing.prices_at(df.withColumn("rate_hour", at_hour))
        return replace(pricing, prepared=scratch_table(prices))

    def _with_decimals(self, rates: DataFrame, *details: DataFrame) -> DataFrame:
        asset_attributes = self._per_asset(*details)
        return _with_unit_price(
            lookup(rates.drop("pair"), asset_attributes, "asset", hot=self.hot_assets)
        )

    def value_at_event_time(self, df: DataFrame, amount_col: str) -> DataFrame:
        """Add `usd_<amount_col>` using the rate as of each row's `event_time`, to the second."""
        keyed = df.withColumn("rate_second", unix_seconds("event_time"))
        lookup_keys = keyed.select(
            "asset", "rate_second", *named(pair=rate_pair("asset"))
        )
        prices = scratch_table(
            self._with_decimals(rates_as_of_second(lookup_keys, self.rates))
        )
        priced = join_skewed(keyed, prices, "asset", "rate_second")
        return priced.select(
            *df.columns, usd(amount_col, "unit_price").alias(f"usd_{amount_col}")
        )

    def prices_at(self, df: DataFrame, *details: DataFrame) -> DataFrame:
        """Return the `unit_price` for each distinct (`asset`, `rate_hour`) in `df`."""
        lookup_keys = df.select("asset", "rate_hour", *named(pair=rate_pair("asset")))
        return self._with_decimals(rates_as_of_hour(lookup_keys, self.rates), *details)

    def with_unit_price(
        self, df: DataFrame, at_hour: Column | None = None, *details: DataFrame
    ) -> DataFrame:
        if at_hour is None:
            raise ValueError(
                "historic prices need the hour at which each row is priced"
            )
        keyed = df.withColumn("rate_hour", at_hour)
        prices = self.prepared
        if prices is None or details:
            prices = scratch_table(self.prices_at(keyed, *details))
        # The broadcast contains only one row per hour for each hot asset.
        return lookup(keyed, prices, "asset", "rate_hour", hot=self.hot_assets).drop(
            "rate_hour"
        )


class IntervalPricing(HistoricPricing):
    """Historical pricing from stored rate intervals, so incremental runs read only recent rates."""

    @classmethod
    def stored(cls, store: Store, metadata: DataFrame) -> "IntervalPricing":
        return cls(store.rate_intervals.read(), metadata)

    def during(self, first_hour: int, last_hour: int) -> Self:
        start = period_start(f"{first_hour:d}L", HOURLY)
        candidate_rates = super().during(first_hour, last_hour).rates
        is_unexpired = col("valid_to").isNull() | (col("valid_to") > start)
        overlapping_rates = candidate_rates.where(
            f"end_day >= {HOURLY.day_of(first_hour)}"
        ).where(is_unexpired)
        return replace(self, rates=overlapping_rates)
