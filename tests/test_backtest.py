"""The back-test of profit leaders against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tickflow.functions.numbers import steady_sum
from tickflow.operators import windows as W
from tickflow.operators.backtest import leader_trades
from tickflow.plans import analyses
from tickflow.streaming.jobs import FLAT_TICK_SCHEMA

SLIDE = dt.timedelta(minutes=5)


def _price(ticks, symbol, at):
    """The smallest close at the symbol's latest time before ``at``."""
    last = max(t for t, _ in ticks[symbol] if t < at)
    return min(close for t, close in ticks[symbol] if t == last)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_trades_follow_the_leaders(spark, request, tables):
    history = analyses.history_ticks(spark, request.getfixturevalue(tables)).where("symbol IS NOT NULL").cache()
    ticks, inside = defaultdict(list), defaultdict(set)
    for r in history.collect():
        ts = ref.as_utc(r.ts)
        ticks[r.symbol].append((ts, r.close))
        end = ref.EPOCH + ((ts - ref.EPOCH) // SLIDE + 1) * SLIDE
        inside[end].add(r.symbol)
        inside[end + SLIDE].add(r.symbol)
    leaders = {ref.as_utc(r.window_end): r.symbol for r in W.top_profit(history).collect()}
    rows = analyses.leader_backtest(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == len(leaders) == len(inside) > 0
    for r in rows:
        end = ref.as_utc(r.window_end)
        assert r.symbol == leaders[end] and r.window_end - r.window_start == 2 * SLIDE
        prices = {s: (_price(ticks, s, end), _price(ticks, s, end + SLIDE)) for s in inside[end]}
        growth = {s: sell / buy for s, (buy, sell) in prices.items() if buy}
        assert (r.buy_price, r.sell_price) == prices[r.symbol] and r.growth == growth.get(r.symbol)
        assert r.market_growth == (pytest.approx(sum(growth.values()) / len(growth)) if growth else None)


def test_sums_do_not_depend_on_the_order(spark):
    # Made-up values of very different sizes, so that plain sums depend on the order.
    pick = random.Random(4)
    values = [pick.uniform(-1, 1) * 10.0 ** pick.randrange(-6, 12) for _ in range(5000)]
    total = lambda rows: spark.createDataFrame([(v,) for v in rows], "v double").agg(steady_sum(F.col("v"))).first()[0]
    assert total(values) == total(sorted(values)) == total(sorted(values, key=abs)) == pytest.approx(math.fsum(values), rel=1e-15)
    assert total([1e300, 1.0, None]) == 1e300 and total([None]) is None and total([]) is None


def test_a_free_symbol_has_no_growth(spark):
    # Made-up prices: bought for nothing, so no growth can be stated.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ticks = spark.createDataFrame([("A", None, at, 0.0, 1.0, -5.0, 0.0, 1.0)], FLAT_TICK_SCHEMA)
    assert {(r.symbol, r.buy_price, r.sell_price, r.growth, r.market_growth) for r in leader_trades(ticks).collect()} == {
        ("A", 0.0, 0.0, None, None)
    }
    assert leader_trades(ticks.limit(0)).count() == 0
