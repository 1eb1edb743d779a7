"""Group events on the sample tables and on made-up chains: deep, broken and circular ones."""

from __future__ import annotations

import random

from fieldreports.jobs import events
from fieldreports.operators.events import trace_calls
from tests.conftest import assert_same, duck, folder


def test_group_events_match_sql(spark, out_dir):
    for name in ("sf0.001", "sf0.01", "odd"):
        data = folder(name)
        con = duck(data)
        assert_same(events.group_events(spark, data, out_dir), con, events.GROUP_EVENTS_SQL)
        found = events.group_events(spark, data, out_dir).agg({"attendees": "sum"}).first()[0] or 0
        unplaced = spark.read.parquet(f"{out_dir}/unplaced_attendees").count()
        assert found + unplaced == con.execute("SELECT count(*) FROM call_log WHERE parent_call_id IS NOT NULL").fetchone()[0]


def by_hand(parent, call):
    seen, at, depth = set(), call, 0
    while parent[at] is not None:
        if at in seen:
            return None, None, "circle"
        seen.add(at)
        at, depth = parent[at], depth + 1
        if at not in parent:
            return None, None, "missing call"
    return at, depth, None


def test_chains_of_any_shape(spark):
    chance = random.Random(6)
    parent = {"root": None, "lonely": None, "self": "self", "empty": ""}
    parent |= {f"d{i}": f"d{i - 1}" if i else "root" for i in range(100)}  # a deep chain
    parent |= {f"x{i}": f"x{i - 1}" if i else "gone" for i in range(9)}  # ends at a call that is not there
    parent |= {f"c{i}": f"c{(i + 1) % 5}" for i in range(5)} | {f"into{i}": "c2" if i == 0 else f"into{i - 1}" for i in range(20)}
    parent |= {f"r{i}": chance.choice(["root", "self", "d50", f"r{chance.randrange(60)}"]) for i in range(60)}
    for some in (parent, {"a": "b", "b": "a"}, {"a": None}, {f"d{i}": f"d{i - 1}" if i else None for i in range(33)}):
        calls = spark.createDataFrame(list(some.items()), "call_id string, parent_call_id string")
        found = {r.call_id: (r.event_id, r.depth, r.reason) for r in trace_calls(calls).collect()}
        assert found == {c: by_hand(some, c) for c in some if some[c] is not None}
