"""Declarative description of a dataset: how its files are written, what its
records look like, which columns identify a record and which quality rules
apply to incoming rows.

Everything downstream (parsing, staging, rules, upserts) is driven by these
frozen dataclasses, so one dataset is configured in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class CsvDialect:
    """How the files of one dataset are written.

    The same dialect is used for scanning files and for parsing bronze lines,
    so a field that a batch read splits correctly is also split correctly by
    the staged parse.

    ``skip_rows`` lines come before the header. With ``multi_line``, quoted fields
    may contain line breaks: a record then ends at the first line end outside
    quotes. This needs files in which quotes enclose fields and are doubled (or
    escaped) within them, and nowhere else.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    header: bool = True
    skip_rows: int = 0
    multi_line: bool = False
    # Timestamps: the accepted literal (regex) and how to read it.
    timestamp_literal: str = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ssX"

    def parse_options(self) -> dict[str, str]:
        """Options for ``from_csv`` and the CSV reader."""
        options = {"sep": self.delimiter, "quote": self.quote, "escape": self.escape}
        return options | {"multiLine": "true"} if self.multi_line else options


@dataclass(frozen=True)
class Rule:
    """A named quality rule.

    ``predicate`` is a SQL boolean expression over the dataset's columns.
    A row passes only when the predicate is true; false and null both fail,
    which is what ``passed`` returns. ``action`` decides what a failing row
    does: ``warn`` keeps it and counts it, ``drop`` removes it and ``fail``
    aborts the update.
    """

    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"rule {self.name!r}: action must be one of {ACTIONS}, got {self.action!r}")

    def value(self) -> Column:
        """The predicate as a column: true, false or null."""
        return F.expr(self.predicate)

    def passed(self) -> Column:
        return F.coalesce(self.value(), F.lit(False))


def parse_schema(ddl: str) -> StructType:
    """Parse ``struct<a:int,...>`` or ``a int, b string`` into a StructType."""
    text = ddl.strip()
    parsed = DataType.fromDDL(text)
    if not isinstance(parsed, StructType):
        raise ValueError(f"schema must be a struct, got {parsed.simpleString()}")
    return parsed


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: its landing folder, record schema, key and rules."""

    name: str
    ddl: str
    keys: tuple[str, ...] | None = None
    rules: tuple[Rule, ...] = ()
    dialect: CsvDialect = field(default_factory=CsvDialect)
    folder: str | None = None

    @property
    def source_folder(self) -> str:
        return self.folder or self.name

    @property
    def schema(self) -> StructType:
        return parse_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def rules_for(self, action: str) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == action)

    def validate(self) -> list[str]:
        """Problems that make the spec unusable, as messages (empty when fine)."""
        problems = []
        cols = set(self.columns)
        if not self.keys:
            problems.append(f"{self.name}: no key columns")
        else:
            problems += [f"{self.name}: key column {k!r} not in schema" for k in self.keys if k not in cols]
        names = [r.name for r in self.rules]
        if len(names) != len(set(names)):
            problems.append(f"{self.name}: rule names repeat")
        return problems
