"""Column-level building blocks: CSV splitting and typing, path handling and
latest-value aggregates. All are compositions of Spark built-ins."""

from tidemark.functions.csv import (
    field_count,
    split_fields,
    typed_field,
    typed_record,
)
from tidemark.functions.latest import key_encoding, latest_non_null, latest_row, version
from tidemark.functions.paths import decoded, display_path

__all__ = [
    "decoded",
    "display_path",
    "field_count",
    "latest_non_null",
    "key_encoding",
    "latest_row",
    "split_fields",
    "typed_field",
    "typed_record",
    "version",
]
