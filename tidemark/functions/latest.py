"""Aggregate expressions that pick the latest value per key.

A "version" of a column is ``struct(seq, value)``: comparing versions compares
the sequence first and, among equal sequences, the value itself, so the
winner is fully determined by the data and never by arrival order. Taking the
maximum version is associative, commutative and idempotent, which is what
lets batches be merged in any order and replayed without changing the result,
and lets Spark reduce hot keys map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEQ = "s"
VAL = "v"
KEY = "__key"


def version(value: Column, seq: Column) -> Column:
    """``struct(seq, value)``, or null when the value is null."""
    return F.when(value.isNotNull(), F.struct(seq.alias(SEQ), value.alias(VAL)))


def latest_non_null(value: Column, seq: Column) -> Column:
    """Aggregate: the version holding the latest non-null value."""
    return F.max(version(value, seq))


def latest_value(value: Column, seq: Column) -> Column:
    """Aggregate: the version of the latest value, a null update included."""
    return F.max(F.struct(seq.alias(SEQ), value.alias(VAL)))


def latest_row(columns: Sequence[str], seq: Column) -> Column:
    """Aggregate: the version holding the whole latest row, nulls included."""
    row = F.struct(*[F.col(c) for c in columns])
    return F.max(F.struct(seq.alias(SEQ), row.alias(VAL)))


def sequence(*cols: str | Column) -> Column:
    """A sequence made of one or more ordering columns, compared left to right."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.struct(*[p.alias(f"_{i}") for i, p in enumerate(parts)])


def key_encoding(keys: Sequence[str]) -> Column:
    """An exact, never-null text form of a (possibly composite) key.

    Null key parts are left out of the JSON object, so ``(x, null)`` and
    ``(null, x)`` stay apart while two null parts still match, as in
    ``groupBy``. Stored states are bucketed and joined on it.
    """
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.struct(*[F.col(k) for k in keys]), exact)
