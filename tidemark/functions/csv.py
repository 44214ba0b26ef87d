"""Column expressions that split CSV lines and convert fields to types.

Parsing happens in two steps, both built from Spark's own expressions so the
work stays inside whole-stage code generation:

1. ``split_fields`` runs ``from_csv`` with an all-string schema of the same
   width, which handles the delimiter, quoting and doubled quotes.
2. ``typed_field`` converts one text field with a strict literal check, so an
   invalid value (``12..5``, ``N/A``, ``2026-02-30``) becomes null instead of
   something the lenient CSV converters might accept.

The same checks decide which fields land in the rescue column and which lines
are quarantined, so "parses as null" and "is reported as bad" never disagree.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.spec import CsvDialect

# Literal forms accepted for each type family.
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"


def _quote_ddl_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_schema_ddl(schema: StructType) -> str:
    """DDL of a schema with the same field names, all strings."""
    return ", ".join(f"{_quote_ddl_name(f.name)} STRING" for f in schema.fields)


def split_fields(value: Column, schema: StructType, dialect: CsvDialect) -> Column:
    """Split a line into a struct of unquoted text fields, by position.

    Missing trailing fields are null, extra fields are discarded and empty
    fields (quoted or not) are null.
    """
    return F.from_csv(value, string_schema_ddl(schema), dialect.parse_options())


def field_count(value: Column, dialect: CsvDialect) -> Column:
    """Number of fields in a line: delimiters outside quoted sections, plus one.

    As for the parser, quotes enclose a field only from its first character on; a
    quote later in a field, such as an inch mark, is plain text.
    """
    q = re.escape(dialect.quote)
    if dialect.escape != dialect.quote:
        e = re.escape(dialect.escape)
        value = F.regexp_replace(value, f"{e}[{e}{q}]", "")
    # \G continues a field behind a doubled quote, and is the start of the line at first.
    bare = F.regexp_replace(value, f"(?:(?<={re.escape(dialect.delimiter)})|\\G){q}[^{q}]*{q}", "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(dialect.delimiter), F.lit(""))) + 1


def typed_field(text: Column, dtype: DataType, dialect: CsvDialect | None = None) -> Column:
    """Convert one text field to ``dtype``; null when it is not a valid literal.

    Timestamps follow the dialect's literal and format (UTC unless the
    literal carries an offset).
    """
    dialect = dialect or CsvDialect()
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(dtype))
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(DATE_LITERAL), F.try_to_date(text, DATE_FORMAT))
    if isinstance(dtype, TimestampType):
        parsed = F.try_to_timestamp(text, F.lit(dialect.timestamp_format))
        return F.when(text.rlike(dialect.timestamp_literal), parsed)
    if isinstance(dtype, TimestampNTZType):
        parsed = F.try_to_timestamp(text, F.lit(dialect.timestamp_format))
        return F.when(text.rlike(dialect.timestamp_literal), parsed.cast(TimestampNTZType()))
    if isinstance(dtype, BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == F.lit("true"))
    return text.try_cast(dtype)


def typed_record(fields: Column, schema: StructType, dialect: CsvDialect | None = None) -> Column:
    """Struct of typed values from a struct of text fields with the same names."""
    return F.struct(*[typed_field(fields[f.name], f.dataType, dialect).alias(f.name) for f in schema.fields])


def misfit_fields(fields: Column, schema: StructType, dialect: CsvDialect | None = None) -> Column:
    """Map of column name to text for every non-empty field that is not a valid
    literal of its type; an empty map when all fields fit."""
    entries = [
        F.when(
            fields[f.name].isNotNull() & typed_field(fields[f.name], f.dataType, dialect).isNull(),
            F.struct(F.lit(f.name).alias("k"), fields[f.name].alias("v")),
        )
        for f in schema.fields
        if not isinstance(f.dataType, StringType)
    ]
    if not entries:
        return F.create_map().cast("map<string,string>")
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def any_misfit(fields: Column, schema: StructType, dialect: CsvDialect | None = None) -> Column:
    """True when some non-empty field is not a valid literal of its type.

    A plain disjunction, so it stays in generated code; use
    :func:`misfit_fields` when the misfit fields themselves are needed.
    """
    cond = F.lit(False)
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):
            cond = cond | (fields[f.name].isNotNull() & typed_field(fields[f.name], f.dataType, dialect).isNull())
    return cond
