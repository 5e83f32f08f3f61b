"""What buying each reported profit leader would have brought.

A leader is bought when its window closes and sold at the next report, one
slide later. Both prices, and the profit that made it the leader, come from
sums and last prices per pane of one slide: a window of two slides is two
panes, and the pane after it holds the selling price. So every tick is
counted once, and no symbol's history is searched for a price. Sums don't
depend on the order of the rows, so a back-test can be repeated bit by bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import round_half_up, steady_sum

PANE = "5 minutes"


def panes(ticks: DataFrame) -> DataFrame:
    """Sums of open and close and the last close per symbol and pane.

    Of ticks that share the pane's last time, the smallest close counts.
    """
    last = F.min(F.struct(-F.unix_micros("ts"), "close"))["close"]
    return ticks.groupBy("symbol", F.window("ts", PANE).alias("pane")).agg(
        steady_sum(F.col("open")).alias("sum_open"), steady_sum(F.col("close")).alias("sum_close"), last.alias("last_close")
    )


def window_trades(ticks: DataFrame) -> DataFrame:
    """Profit, buying and selling price and growth of every symbol with ticks in a sliding window.

    A price is the close of the symbol's latest tick before that time. Growth
    is null where the buying price is 0. Ticks without a symbol are left out.
    """
    end, slide = F.col("pane.end"), F.expr(f"INTERVAL {PANE}")
    # The pane is the newer half of one window, the older half of the next, and follows the one before.
    uses = [(end, 1), (end + slide, 2), (end - slide, 0)]
    used = F.explode(F.array(*[F.struct(at.alias("window_end"), F.lit(age).alias("age")) for at, age in uses]))
    rows = panes(ticks.where("symbol IS NOT NULL")).select("*", used.alias("use")).select("*", "use.*")
    inside, price = F.col("age") > 0, F.struct("age", "last_close")
    trades = rows.groupBy("window_end", "symbol").agg(
        (F.sum(F.when(inside, F.col("sum_close"))) - F.sum(F.when(inside, F.col("sum_open")))).alias("profit"),
        F.min(F.when(inside, price))["last_close"].alias("buy_price"),
        F.min(price)["last_close"].alias("sell_price"),
    )
    growth = F.when(F.col("buy_price") != 0, F.col("sell_price") / F.col("buy_price"))
    return trades.where("buy_price IS NOT NULL").withColumn("growth", growth)


def leader_trades(ticks: DataFrame) -> DataFrame:
    """The trade in each window's profit leader, and the mean growth of all symbols in the window.

    Leaders are chosen as in :func:`tickflow.operators.windows.window_leader`.
    """
    rank = F.lit(0.0) - round_half_up(F.col("profit"), 6)
    best = F.min(F.struct(rank.alias("rank"), "symbol", "buy_price", "sell_price", "growth")).alias("best")
    growths = F.count("growth")
    market = F.when(growths > 0, steady_sum(F.col("growth")) / growths)
    windows = window_trades(ticks).groupBy("window_end").agg(best, market.alias("market_growth"))
    start = (F.col("window_end") - 2 * F.expr(f"INTERVAL {PANE}")).alias("window_start")
    return windows.select(
        start, "window_end", "best.symbol", "best.buy_price", "best.sell_price", "best.growth", "market_growth"
    )
