"""Committed positions and resume backlogs against a brute-force computation."""

from __future__ import annotations

from collections import defaultdict

from tickflow.operators import offsets as O
from tickflow.sources.tables import table


def _latest(commits):
    best = {}
    for r in commits:
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (r["commit_ts"], r["offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def test_positions_and_backlog(spark, odd):
    commits = table(spark, odd, "offset_commits")
    messages = table(spark, odd, "tick_messages")
    rows = commits.collect()
    latest = _latest(rows)
    got = {(r["group_id"], r["topic"], r["partition"]): (r["commit_ts"], r["offset"])
           for r in O.committed_positions(commits).collect()}
    assert got == latest

    offsets = defaultdict(list)
    for r in messages.select("topic", "partition", "offset").collect():
        offsets[(r["topic"], r["partition"])].append(r["offset"])
    expected = {}
    for g, t in {(r["group_id"], r["topic"]) for r in rows}:
        for (topic, p), offs in offsets.items():
            if topic != t:
                continue
            c = latest.get((g, t, p))
            pos = c[1] if c and min(offs) <= c[1] <= max(offs) + 1 else None
            expected[(g, t, p)] = (pos, 0 if pos is None else sum(o >= pos for o in offs))
    got = {(r["group_id"], r["topic"], r["partition"]): (r["position"], r["backlog"])
           for r in O.backlog_counts(commits, messages).collect()}
    assert got == expected


def test_starting_offsets_json(spark):
    positions = spark.createDataFrame([("g", "t", 0, 5), ("g", "t", 1, None)], "group_id string, topic string, partition int, position bigint")
    assert O.starting_offsets(positions, "t") == '{"t": {"0": 5, "1": -1}}'


def test_catching_up_writes_results_and_commits(spark, small):
    from tickflow.plans import backfill, offsets
    from tickflow.operators.decode import accepted, classify_messages

    missed = offsets.group_backlog(spark, small, "tick-audit", "market.ticks")
    assert missed.count() > 0
    out = offsets.catch_up(spark, small, "tick-audit", "market.ticks")
    results = backfill.read_results(spark, out)
    for name, want in backfill.analysis_results(accepted(classify_messages(missed, clock="arrival"))).items():
        got = results.where(results.analysis == name)
        assert spark.read.text(f"{out}/reports/{name}/text").count() == got.count() == want.count() > 0
        key = lambda r: (r.window_start, r.symbol or "", round(r.value, 6))
        assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
    last = {r["partition"]: r["max(offset)"] + 1 for r in missed.groupBy("partition").agg({"offset": "max"}).collect()}
    assert {r["partition"]: r["offset"] for r in spark.read.parquet(f"{out}/commits").collect()} == last
    decoded = spark.read.parquet(f"{out}/decoded")
    assert decoded.count() == missed.count() and decoded.where("outcome = 'quarantine'").count() > 0
