"""Properties of the snapshot merge operators on generated snapshot sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vulnlake.operators.snapshot import (change_feed, dropped_keys, merge_on_content, merge_on_marker,
                                         replay_marker_merge, view_change_feed)

KEYS = st.sampled_from(["a", "b", "c", "d", "e"])
ROW = st.tuples(st.sampled_from(["m1", "m2", "", None]), st.sampled_from(["x", "y", None]))
SNAPSHOT = st.dictionaries(KEYS, ROW, max_size=5)
SEQUENCE = st.lists(SNAPSHOT, min_size=1, max_size=5)
SCHEMA = "src string, k string, seq int, marker string, v string"


def _sequential(snapshots):
    stored, states = {}, []
    for seq, snap in enumerate(snapshots, start=1):
        new = {}
        for k, (marker, v) in snap.items():
            if k in stored and (stored[k][0] or "") == (marker or ""):
                new[k] = stored[k]
            else:
                new[k] = (marker, v, seq)
        stored = new
        states.append(dict(stored))
    return states


def _rows(snapshots):
    return [("s", k, seq, m, v) for seq, snap in enumerate(snapshots, start=1) for k, (m, v) in snap.items()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SEQUENCE)
def test_replay_equals_sequential_merges(spark, snapshots):
    rows = _rows(snapshots)
    if not rows:
        return
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    states = replay_marker_merge(df, ["src"], ["k"], "seq", "marker", ["marker", "v"])
    got = {}
    for r in states.collect():
        got.setdefault(r["seq"], {})[r["k"]] = (r["stored"]["marker"], r["stored"]["v"], r["stored"]["_event_seq"])
    want = _sequential(snapshots)
    for seq, state in enumerate(want, start=1):
        assert got.get(seq, {}) == state


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SEQUENCE)
def test_single_step_merge_equals_replay(spark, snapshots):
    want = _sequential(snapshots)
    target = spark.createDataFrame([], "k string, marker string, v string")
    for seq, snap in enumerate(snapshots, start=1):
        source = spark.createDataFrame([(k, m, v) for k, (m, v) in snap.items()],
                                       "k string, marker string, v string")
        merged = merge_on_marker(target, source, ["k"], "marker", ["marker", "v"]).drop("_op")
        # Start the next step from the collected rows: a test-sized table.
        target = spark.createDataFrame(merged.collect(), "k string, marker string, v string")
        got = {r["k"]: (r["marker"], r["v"]) for r in target.collect()}
        assert got == {k: (m, v) for k, (m, v, _) in want[seq - 1].items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SNAPSHOT, SNAPSHOT)
def test_change_feed_takes_before_to_after(spark, before, after):
    b = spark.createDataFrame([(k, m, v) for k, (m, v) in before.items()], "k string, marker string, v string")
    a = spark.createDataFrame([(k, m, v) for k, (m, v) in after.items()], "k string, marker string, v string")
    merged = {r["k"]: (r["marker"], r["v"]) for r in merge_on_content(b, a, ["k"], ["marker", "v"]).collect()}
    blank = lambda t: tuple(x or "" for x in t)
    # Content merge keeps the stored row only where nothing differs as text.
    assert {k: blank(v) for k, v in merged.items()} == {k: blank(v) for k, v in after.items()}
    state = {k: v for k, v in before.items()}
    for r in change_feed(b, a, ["k"], ["marker", "v"]).collect():
        if r["change_type"] == "delete":
            del state[r["k"]]
        elif r["change_type"] in ("insert", "update_postimage"):
            state[r["k"]] = (r["image"]["marker"], r["image"]["v"])
    assert {k: blank(v) for k, v in state.items()} == {k: blank(v) for k, v in after.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SEQUENCE)
def test_view_feed_equals_pairwise_feeds(spark, snapshots):
    rows = _rows(snapshots)
    if not rows:
        return
    df = spark.createDataFrame(rows, SCHEMA)
    states = replay_marker_merge(df, ["src"], ["k"], "seq", "marker", ["marker", "v"])
    last = spark.createDataFrame([("s", len(snapshots))], "src string, _last_seq int")
    dels = dropped_keys(states, ["src"], ["k"], "seq", last)
    present = F.coalesce(F.col("stored.v"), F.lit("")) != "y"  # a view that hides v = 'y'
    values = F.struct(F.col("stored.marker").alias("marker"), F.col("stored.v").alias("v"))
    feed = view_change_feed(states, dels, ["src"], ["k"], "seq", present, values, ["marker", "v"])
    got = sorted((r["seq"], r["k"], r["change_type"]) for r in feed.collect())
    seq_states = _sequential(snapshots)
    want = []
    prev = {}
    for seq, st_ in enumerate(seq_states, start=1):
        view = {k: (m, v) for k, (m, v, _) in st_.items() if (v or "") != "y"}
        for k in set(prev) | set(view):
            if k not in prev:
                want.append((seq, k, "insert"))
            elif k not in view:
                want.append((seq, k, "delete"))
            elif tuple(x or "" for x in prev[k]) != tuple(x or "" for x in view[k]):
                want += [(seq, k, "update_preimage"), (seq, k, "update_postimage")]
        prev = view
    assert got == sorted(want)
