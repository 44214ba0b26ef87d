import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.upsert import (
    IGNORE_NULLS,
    apply_deletes,
    apply_truncates,
    current_rows,
    merge_states,
    reduce_changes,
    scd2_history,
    upsert_ignore_nulls,
    upsert_latest,
)

SCHEMA = "key int, seq int, a string, b string"


def run(spark, rows, fn):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in fn(df, ["key"], "seq").collect()), key=repr)


@pytest.mark.parametrize(
    "rows, latest, ignore",
    [
        ([(1, 2, "new", "y"), (1, 1, "old", "x")], [(1, "new", "y")], [(1, "new", "y")]),
        ([(1, 1, "p", "x"), (1, 2, None, "y")], [(1, None, "y")], [(1, "p", "y")]),
        ([(1, 1, "p", "x"), (1, 3, None, "z"), (1, 2, "q", None)], [(1, None, "z")], [(1, "q", "z")]),
        ([(1, 1, "p", "z"), (1, 1, "q", "x")], [(1, "q", "x")], [(1, "q", "z")]),
        ([(None, 1, "p", "x"), (None, 2, "q", "y")], [(None, "q", "y")], [(None, "q", "y")]),
    ],
)
def test_upsert_cases(spark, rows, latest, ignore):
    assert run(spark, rows, upsert_latest) == latest
    assert run(spark, rows, upsert_ignore_nulls) == ignore


def brute_force_ignore_nulls(rows):
    out = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        vals = []
        for col in (2, 3):
            cands = [(r[1], r[col]) for r in mine if r[col] is not None]
            vals.append(max(cands)[1] if cands else None)
        out[key] = tuple(vals)
    return sorted((k, *v) for k, v in out.items())


def test_batching_order_and_replay_do_not_change_the_result(spark):
    rng = random.Random(7)
    values = [None, "a", "b", "c"]
    rows = [(rng.choice([1, 2, 3, None]), rng.randint(1, 6), rng.choice(values), rng.choice(values)) for _ in range(60)]
    want = brute_force_ignore_nulls([(k if k is not None else -1, *rest) for k, *rest in rows])
    want = sorted((tuple(None if (i == 0 and x == -1) else x for i, x in enumerate(r)) for r in want), key=repr)
    cols = ["a", "b"]
    for trial in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cut = sorted(rng.sample(range(1, len(rows)), 3))
        batches = [shuffled[i:j] for i, j in zip([0, *cut], [*cut, len(rows)])]
        batches.append(batches[trial])  # a replayed batch
        states = [
            reduce_changes(spark.createDataFrame(b, SCHEMA), ["key"], cols, F.col("seq"), IGNORE_NULLS) for b in batches
        ]
        merged = states[0]
        for s in states[1:]:
            merged = merge_states(merged.unionByName(s), ["key"])
        got = sorted((tuple(r) for r in current_rows(merged, ["key"], cols).collect()), key=repr)
        assert got == want


def ts(day):
    return dt.datetime(2026, 1, day)


def test_scd2_collapses_equal_states(spark):
    rows = [
        (1, ts(1), "p", "x"),
        (1, ts(2), None, "x"),  # same state after null-ignoring: no new interval
        (1, ts(3), "q", None),
        (1, ts(5), "q", "y"),
        (2, ts(4), "r", None),
    ]
    df = spark.createDataFrame(rows, "key int, seq timestamp, a string, b string")
    got = sorted(tuple(r) for r in scd2_history(df, ["key"], "seq").collect())
    assert got == [
        (1, "p", "x", ts(1), ts(3)),
        (1, "q", "x", ts(3), ts(5)),
        (1, "q", "y", ts(5), None),
        (2, "r", None, ts(4), None),
    ]


def test_deletes_hide_values_at_or_below_the_delete(spark):
    changes = spark.createDataFrame(
        [(1, ts(1), "p", "x"), (1, ts(5), None, "late"), (2, ts(1), "q", "y"), (3, ts(2), "r", "z")],
        "key int, seq timestamp, a string, b string",
    )
    state = reduce_changes(changes, ["key"], ["a", "b"], F.col("seq"))
    deletes = spark.createDataFrame([(1, ts(3)), (2, ts(3)), (2, ts(1))], "key int, at timestamp")
    out = current_rows(apply_deletes(state, deletes, ["key"], ["a", "b"], "at"), ["key"], ["a", "b"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, "late"), (3, "r", "z")]


def test_truncate_keeps_only_later_changes(spark):
    changes = spark.createDataFrame(
        [(1, ts(1), "p", "x"), (1, ts(5), "n", None), (2, ts(2), "q", "y")], "key int, seq timestamp, a string, b string"
    )
    state = reduce_changes(changes, ["key"], ["a", "b"], F.col("seq"))
    out = current_rows(apply_truncates(state, F.lit(ts(3)), ["a", "b"]), ["key"], ["a", "b"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "n", None)]


def test_hot_key_is_reduced_before_the_shuffle(spark):
    df = spark.range(0, 2000).select(F.lit(1).alias("key"), F.col("id").cast("int").alias("seq"),
                                     F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    out = upsert_ignore_nulls(df, ["key"], "seq")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert out.collect()[0]["a"] == "1999"


def brute_force_history(rows):
    """Intervals per key from a direct reading of the rule."""
    out = []
    for key in sorted({r[0] for r in rows}, key=repr):
        mine = [r for r in rows if r[0] == key]
        state, runs = [None, None], []
        for seq in sorted({r[1] for r in mine}):
            at = [r for r in mine if r[1] == seq]
            for i in (0, 1):
                vals = [r[2 + i] for r in at if r[2 + i] is not None]
                if vals:
                    state[i] = max(vals)
            if not runs or runs[-1][0] != tuple(state):
                runs.append((tuple(state), seq))
        for j, (st, start) in enumerate(runs):
            end = runs[j + 1][1] if j + 1 < len(runs) else None
            out.append((key, *st, start, end))
    return sorted(out, key=repr)


def test_scd2_matches_brute_force_on_random_changes(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice([1, 2, None]), ts(rng.randint(1, 9)), rng.choice([None, "a", "b"]), rng.choice([None, "x", "y"]))
        for _ in range(80)
    ]
    df = spark.createDataFrame(rows, "key int, seq timestamp, a string, b string")
    got = sorted((tuple(r) for r in scd2_history(df, ["key"], "seq").collect()), key=repr)
    assert got == brute_force_history(rows)
