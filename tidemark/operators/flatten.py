"""Flattening nested records: struct fields become columns, arrays become rows.

All of it is schema-driven ``select`` and ``explode_outer``: the plan is
built once from the schema and stays inside Spark's code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

COLLISIONS = ("error", "prefix", "overwrite")


def flatten_structs(
    df: DataFrame, on_collision: str = "error", in_place: bool = False, only: set[str] | None = None
) -> DataFrame:
    """Replace each top-level struct column by its fields.

    By default the fields are appended after the other columns; with
    ``in_place`` they take the struct's position, so repeated flattening
    keeps leaves in depth-first order. Fields keep their own names. A field
    whose name is already taken raises, unless ``on_collision`` is ``prefix``
    (the field becomes ``<struct>_<field>``) or ``overwrite`` (the later
    column wins). ``only`` limits flattening to the named columns.
    """
    if on_collision not in COLLISIONS:
        raise ValueError(f"on_collision must be one of {COLLISIONS}")

    def splits(f) -> bool:
        return isinstance(f.dataType, StructType) and (only is None or f.name in only)

    structs = [f for f in df.schema.fields if splits(f)]
    if not structs:
        return df
    if in_place:
        order = df.schema.fields
    else:
        order = [f for f in df.schema.fields if not splits(f)] + structs
    out: dict[str, object] = {}
    plain = {f.name for f in df.schema.fields if not splits(f)}
    for s in order:
        if not splits(s):
            if s.name in out and on_collision == "overwrite":
                out.pop(s.name)
            out[s.name] = F.col(f"`{s.name}`")
            continue
        for field in s.dataType.fields:
            name = field.name
            col = F.col(f"`{s.name}`").getField(name)
            if name in out or (in_place and name in plain):
                if on_collision == "error":
                    raise ValueError(f"field {s.name}.{name} collides with an existing column {name!r}")
                if on_collision == "prefix":
                    name = f"{s.name}_{name}"
                    if name in out:
                        raise ValueError(f"prefixed name {name!r} is taken too")
                else:
                    out.pop(name)
            out[name] = col
    return df.select(*[c.alias(n) for n, c in out.items()])


def explode_arrays(df: DataFrame) -> DataFrame:
    """One row per element of each array column, under the same name.

    A null or empty array gives one row with null. Several arrays in a row
    multiply: every element of one is paired with every element of the other.
    """
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    for name in arrays:
        cols = [F.explode_outer(F.col(f"`{c}`")).alias(c) if c == name else F.col(f"`{c}`") for c in df.columns]
        df = df.select(*cols)
    return df


def flatten_nested(df: DataFrame, on_collision: str = "error", in_place: bool = False) -> DataFrame:
    """One level of flattening: arrays become rows, then structs become columns.

    Only columns that were structs before the step are split, so an array
    of structs becomes a struct column, which a further call flattens.
    """
    structs = {f.name for f in df.schema.fields if isinstance(f.dataType, StructType)}
    return flatten_structs(explode_arrays(df), on_collision=on_collision, in_place=in_place, only=structs)


def is_flat(df: DataFrame) -> bool:
    return not any(isinstance(f.dataType, (StructType, ArrayType)) for f in df.schema.fields)


def flatten_recursive(df: DataFrame, on_collision: str = "error") -> DataFrame:
    """Flatten until no struct or array column is left; leaves keep depth-first order."""
    while not is_flat(df):
        df = flatten_nested(df, on_collision=on_collision, in_place=True)
    return df
