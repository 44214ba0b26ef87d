"""Keyed upserts without MERGE: the current row per key as an aggregate.

Change rows carry a sequence (by default the file's modification time). The
state of a key holds, per column, the version ``struct(seq, value)`` of its
latest non-null value (``ignore_nulls``) or the version of its whole latest
row (``latest_row``). Reducing by ``max`` is associative, commutative and
idempotent, so

* batches can be reduced separately and merged later in any order,
* replaying a batch changes nothing,
* a late change with an older sequence never overrides a newer value, and
* Spark aggregates partially before the shuffle, so a key holding a third of
  all rows is shrunk map-side to one row per task before it moves.

Null key parts are equal to each other, as in ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.latest import KEY, SEQ, VAL, key_encoding, latest_non_null, latest_row, latest_value, version

IGNORE_NULLS = "ignore_nulls"
LATEST_ROW = "latest_row"
ROW_STATE = "__row"


def _seq(seq: str | Column) -> Column:
    return F.col(seq) if isinstance(seq, str) else seq


def value_columns(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    skip = set(keys) | set(exclude)
    return [c for c in df.columns if c not in skip]


def reduce_changes(
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seq: str | Column,
    mode: str = IGNORE_NULLS,
    null_updates: Sequence[str] = (),
) -> DataFrame:
    """Reduce change rows to one state row per key.

    In ``ignore_nulls`` mode, columns named in ``null_updates`` still take
    their value from the latest row even when it is null.
    """
    s = _seq(seq)
    if mode == IGNORE_NULLS:
        overwrite = set(null_updates)
        aggs = [
            (latest_value if c in overwrite else latest_non_null)(F.col(c), s).alias(c) for c in columns
        ]
    elif mode == LATEST_ROW:
        aggs = [latest_row(columns, s).alias(ROW_STATE)]
    else:
        raise ValueError(f"unknown upsert mode {mode!r}")
    return _per_key(changes, keys, aggs)


def _per_key(rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """One row per key; a dataset may have no columns but its keys."""
    return rows.groupBy(*keys).agg(*aggs) if aggs else rows.select(*keys).distinct()


def merge_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge state rows (e.g. a snapshot unioned with newer batches)."""
    cols = [c for c in states.columns if c not in keys]
    return _per_key(states, keys, [F.max(c).alias(c) for c in cols])


def merge_keyed(base: DataFrame, incoming: DataFrame, keys: Sequence[str], columns: Sequence[str],
                key: str = "__key") -> DataFrame:
    """Merge a stored state with newer reduced changes, one row per key each.

    A full outer join on the encoded key followed by ``greatest`` per column
    version: the same result as ``merge_states`` over their union, but when
    ``base`` is bucketed on ``key`` only ``incoming`` is shuffled.
    """
    b, c = base.alias("b"), incoming.alias("c")
    joined = b.join(c, on=F.col(f"b.{key}") == F.col(f"c.{key}"), how="full_outer")
    return joined.select(
        F.coalesce(F.col(f"b.{key}"), F.col(f"c.{key}")).alias(key),
        *[F.coalesce(F.col(f"b.`{k}`"), F.col(f"c.`{k}`")).alias(k) for k in keys],
        *[F.greatest(F.col(f"b.`{x}`"), F.col(f"c.`{x}`")).alias(x) for x in columns],
    )


def current_rows(state: DataFrame, keys: Sequence[str], columns: Sequence[str], mode: str = IGNORE_NULLS) -> DataFrame:
    """The published form of a state: keys, then each column's value."""
    if mode == IGNORE_NULLS:
        return state.select(*keys, *[F.col(c)[VAL].alias(c) for c in columns])
    return state.select(*keys, *[F.col(ROW_STATE)[VAL][c].alias(c) for c in columns])


def upsert(
    changes: DataFrame,
    keys: Sequence[str],
    seq: str | Column,
    *,
    columns: Sequence[str] | None = None,
    mode: str = IGNORE_NULLS,
    order: Sequence[str] | None = None,
    null_updates: Sequence[str] = (),
) -> DataFrame:
    """Current row per key from all change rows at once.

    ``columns`` defaults to every non-key column except a string ``seq``.
    The output keeps ``order`` (default: the input's column order).
    """
    exclude = [seq] if isinstance(seq, str) else []
    cols = list(columns) if columns is not None else value_columns(changes, keys, exclude)
    state = reduce_changes(changes, keys, cols, seq, mode, null_updates)
    out = current_rows(state, keys, cols, mode)
    wanted = list(order) if order is not None else [c for c in changes.columns if c in set(keys) | set(cols)]
    return out.select(*wanted)


def upsert_ignore_nulls(changes: DataFrame, keys: Sequence[str], seq: str | Column, **kw) -> DataFrame:
    """Each column takes its latest non-null value; rows may mix deliveries."""
    return upsert(changes, keys, seq, mode=IGNORE_NULLS, **kw)


def upsert_latest(changes: DataFrame, keys: Sequence[str], seq: str | Column, **kw) -> DataFrame:
    """The whole row with the latest sequence, nulls included."""
    return upsert(changes, keys, seq, mode=LATEST_ROW, **kw)


def as_of(changes: DataFrame, seq: str, moment) -> DataFrame:
    """Changes known before ``moment``: the input of a table as it stood then."""
    return changes.where(F.col(seq) < F.lit(moment).cast(changes.schema[seq].dataType))


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    seq: str,
    *,
    columns: Sequence[str] | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Change history as validity intervals (slowly changing dimension type 2).

    For each key, the sequences in order; the state after each is every
    column's latest non-null value so far. Consecutive equal states collapse
    into one row valid from the first sequence of the run until the first
    sequence of the next run (null for the current row).

    Rows are first reduced to one per key and sequence with a partial
    aggregate, so the window only sees one row per delivery of a key.
    """
    cols = list(columns) if columns is not None else value_columns(changes, keys, [seq])
    per_seq = changes.groupBy(*keys, seq).agg(*[F.max(c).alias(c) for c in cols])
    running = Window.partitionBy(*keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(*keys).orderBy(seq)
    states = per_seq.select(
        *keys, seq, *[F.last(c, ignorenulls=True).over(running).alias(c) for c in cols]
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(ordered))
    first = F.row_number().over(ordered) == 1
    runs = states.withColumn("__starts_run", first | ~same).where("__starts_run")
    return runs.select(
        *keys,
        *cols,
        F.col(seq).alias(valid_from),
        F.lead(seq).over(ordered).alias(valid_to),
    )


def apply_deletes(
    state: DataFrame,
    deletes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    delete_seq: str,
) -> DataFrame:
    """Hide values at or below each key's latest delete sequence.

    ``state`` is an ``ignore_nulls`` state (column versions); ``deletes`` holds
    one or more delete markers per key with their sequence. A column version
    survives only if it is newer than the key's latest delete; a deleted key with no
    surviving value is removed. Keys without a delete stay, whatever they hold. Deletes are reduced with ``max`` first, so
    they merge like any other change. When the state carries the encoded key
    (stored states are bucketed on it) the join uses it, so only the deletes
    are shuffled.
    """
    if KEY in state.columns:
        latest_delete = deletes.groupBy(key_encoding(keys).alias(KEY)).agg(F.max(delete_seq).alias("__deleted_at"))
        joined = state.join(latest_delete, KEY, "left")
    else:
        latest_delete = deletes.groupBy(*keys).agg(F.max(delete_seq).alias("__deleted_at"))
        cond = [state[k].eqNullSafe(latest_delete[k]) for k in keys]
        joined = state.join(latest_delete, on=cond, how="left").select(
            *[state[k] for k in keys], *[state[c] for c in columns], F.col("__deleted_at")
        )
    kept = [
        F.when(F.col("__deleted_at").isNull() | (F.col(c)[SEQ] > F.col("__deleted_at")), F.col(c)).alias(c)
        for c in columns
    ]
    out = joined.select(*keys, *kept, "__deleted_at")
    alive = F.col("__deleted_at").isNull()
    for c in columns:
        alive = alive | F.col(c).isNotNull()
    return out.where(alive).drop("__deleted_at")


def apply_truncates(state: DataFrame, truncated_at: Column | None, columns: Sequence[str]) -> DataFrame:
    """Keep only values newer than the table's latest truncate (if any)."""
    if truncated_at is None:
        return state
    kept = [F.when(F.col(c)[SEQ] > truncated_at, F.col(c)).alias(c) for c in columns]
    keys = [c for c in state.columns if c not in set(columns)]
    out = state.select(*keys, *kept)
    alive = F.lit(False)
    for c in columns:
        alive = alive | F.col(c).isNotNull()
    return out.where(alive)


__all__ = [
    "IGNORE_NULLS",
    "LATEST_ROW",
    "apply_deletes",
    "apply_truncates",
    "as_of",
    "current_rows",
    "merge_states",
    "reduce_changes",
    "scd2_history",
    "upsert",
    "upsert_ignore_nulls",
    "upsert_latest",
    "version",
]
