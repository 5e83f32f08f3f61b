"""Window sums, the three analyses and their leaders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tickflow.operators import windows as W
from tickflow.plans import analyses
from tickflow.streaming.jobs import FLAT_TICK_SCHEMA

UTC = dt.timezone.utc

# Made-up golden ticks on 2024-01-01: (time, symbol, open, close, volume).
GOLDEN = [
    ("00:00:00", "BTC", 100, 110, 5),
    ("00:01:00", "ETH", 50, 70, -20),
    ("00:04:59", "BTC", 110, 105, -7),
    ("00:05:00", "BTC", 105, 125, 3),
    ("00:09:59", "XRP", 1, 2, 15),
    ("00:10:00", "ETH", 70, 60, -4),
    ("00:12:00", "XRP", 2, 1.5, -9),
]


def _at(hms, day=1):
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def golden_ticks(spark, rows=GOLDEN):
    data = [
        (sym, f"2024-01-01 {t}", _at(t), float(c), float(max(o, c)), float(o), float(min(o, c)), float(v))
        for t, sym, o, c, v in rows
    ]
    return spark.createDataFrame(data, FLAT_TICK_SCHEMA)


def _by_window(df, measure):
    out = {}
    for r in df.collect():
        start = ref.as_utc(r["window_start"])
        out[(start.strftime("%m-%d %H:%M"), r["symbol"])] = r[measure]
    return out


def test_golden_sliding(spark):
    ticks = golden_ticks(spark)
    avg = _by_window(W.moving_average(ticks), "avg_close")
    assert avg == {
        ("12-31 23:55", "BTC"): 21.5,
        ("12-31 23:55", "ETH"): 7.0,
        ("01-01 00:00", "BTC"): 34.0,
        ("01-01 00:00", "ETH"): 7.0,
        ("01-01 00:00", "XRP"): 0.2,
        ("01-01 00:05", "BTC"): 12.5,
        ("01-01 00:05", "ETH"): 6.0,
        ("01-01 00:05", "XRP"): 0.35,
        ("01-01 00:10", "ETH"): 6.0,
        ("01-01 00:10", "XRP"): 0.15,
    }
    profit = _by_window(W.window_profit(ticks), "profit")
    assert profit[("01-01 00:00", "BTC")] == 25 and profit[("01-01 00:10", "XRP")] == -0.5
    mean = _by_window(W.moving_mean(ticks), "mean_close")
    assert mean[("01-01 00:00", "BTC")] == pytest.approx(113.333333, abs=1e-6)
    top = {k[0]: (k[1], v) for k, v in _by_window(W.top_profit(ticks), "profit").items()}
    assert top == {
        "12-31 23:55": ("ETH", 20.0),
        "01-01 00:00": ("BTC", 25.0),
        "01-01 00:05": ("BTC", 20.0),
        "01-01 00:10": ("XRP", -0.5),
    }


def test_golden_tumbling(spark):
    ticks = golden_ticks(spark)
    vol = _by_window(W.window_volume(ticks), "volume")
    assert vol == {
        ("01-01 00:00", "BTC"): 15.0,
        ("01-01 00:00", "ETH"): 20.0,
        ("01-01 00:00", "XRP"): 15.0,
        ("01-01 00:10", "ETH"): 4.0,
        ("01-01 00:10", "XRP"): 9.0,
    }
    signed = _by_window(W.window_volume_single_sign(ticks), "volume")
    assert signed[("01-01 00:00", "ETH")] == -20.0 and signed[("01-01 00:10", "XRP")] == -9.0
    top = {k[0]: k[1] for k in _by_window(W.top_volume(ticks), "volume")}
    assert top == {"01-01 00:00": "ETH", "01-01 00:10": "XRP"}
    top_signed = {k[0]: k[1] for k in _by_window(W.top_volume_single_sign(ticks), "volume")}
    assert top_signed == {"01-01 00:00": "BTC", "01-01 00:10": "ETH"}


def test_dense_feed_divides_by_ten(spark):
    rows = [(f"00:0{i}:00", "BTC", 1, i + 1, 1) for i in range(10)]
    avg = _by_window(W.moving_average(golden_ticks(spark, rows)), "avg_close")
    assert avg == {("12-31 23:55", "BTC"): 1.5, ("01-01 00:00", "BTC"): 5.5, ("01-01 00:05", "BTC"): 4.0}


def test_empty_and_duplicates(spark):
    assert W.moving_average(golden_ticks(spark, [])).count() == 0
    twice = golden_ticks(spark, GOLDEN[:1] * 2)
    assert _by_window(W.window_close_sum(twice), "sum_close")[("01-01 00:00", "BTC")] == 220.0


def test_null_symbol_and_ties(spark):
    rows = [("00:00:00", None, 1, 2, 5), ("00:01:00", "A", 1, 2, -5), ("00:02:00", "B", 1, 2, 5)]
    top = _by_window(W.top_volume(golden_ticks(spark, rows)), "volume")
    assert list(top) == [("01-01 00:00", None)]


def test_custom_windows_validate():
    with pytest.raises(ValueError):
        W.Windows("5 minutes", "10 minutes")
    with pytest.raises(ValueError):
        W.Windows("0 minutes", "5 minutes")


def test_custom_windows_offset(spark):
    ticks = golden_ticks(spark, GOLDEN[:1])
    out = W.window_profit(ticks, W.Windows("15 minutes", "5 minutes", "2 minutes")).collect()
    starts = sorted(ref.as_utc(r["window_start"]).strftime("%H:%M") for r in out)
    assert starts == ["23:47", "23:52", "23:57"]


def test_analyses_match_brute_force(spark, small):
    decoded = analyses.event_ticks(spark, small).collect()
    ticks = [dict(r.asDict(), ts=ref.as_utc(r["ts"])) for r in decoded]
    close = ref.sums_by_window(ticks, 10, 5, lambda t: t["close"])
    avg = {(ref.micros(ref.as_utc(r["window_start"])), r["symbol"]): r["avg_close"]
           for r in analyses.moving_average(spark, small).collect()}
    assert set(avg) == set(close)
    for k, vs in close.items():
        assert avg[k] == pytest.approx(sum(vs) / 10, rel=1e-9, abs=1e-12)

    profit = {k: ref.round6(sum(t["close"] for t in g) - sum(t["open"] for t in g))
              for k, g in ref.sums_by_window(ticks, 10, 5, lambda t: t).items()}
    best = ref.leaders(profit)
    got = analyses.top_profit(spark, small).collect()
    assert len(got) == len(best)
    for r in got:
        w = ref.micros(ref.as_utc(r["window_start"]))
        assert r["profit"] == pytest.approx(best[w][1], abs=2e-6)
        assert profit[(w, r["symbol"])] == pytest.approx(best[w][1], abs=2e-6)

    volume = {k: ref.round6(sum(abs(t["volume"]) for t in g))
              for k, g in ref.sums_by_window(ticks, 10, 10, lambda t: t).items()}
    best = ref.leaders(volume)
    got = analyses.top_volume(spark, small).collect()
    assert len(got) == len(best)
    for r in got:
        w = ref.micros(ref.as_utc(r["window_start"]))
        assert volume[(w, r["symbol"])] == pytest.approx(best[w][1], abs=2e-6)


def test_sliding_law(spark, small):
    ticks = analyses.event_ticks(spark, small)
    total = ticks.agg(F.sum("close")).first()[0]
    windowed = W.window_close_sum(ticks).agg(F.sum("sum_close")).first()[0]
    assert windowed == pytest.approx(2 * total, rel=1e-9)
    totals = W.window_totals(ticks)
    assert totals.agg(F.sum("n_ticks")).first()[0] == 2 * ticks.count()
    assert totals.where(F.col("sum_abs_volume") < F.abs("sum_volume") - 1e-9).count() == 0
