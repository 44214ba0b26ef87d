"""Column expressions over file paths and names.

Spark reports ``_metadata.file_path`` and ``_metadata.file_name`` URL-encoded
(``a%20b.csv``). Reports and routing compare names as they were delivered, so
names are decoded here, keeping a literal ``+`` as ``+``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def decoded(col: Column) -> Column:
    """URL-decode a path or name; ``+`` stays ``+``. Undecodable text is kept."""
    plain = F.replace(col, F.lit("+"), F.lit("%2B"))
    return F.when(F.contains(col, F.lit("%")), F.coalesce(F.try_url_decode(plain), col)).otherwise(col)


def path_part(col: Column) -> Column:
    """The path of a URI without its scheme and authority (``file:/a/b`` -> ``/a/b``)."""
    return F.regexp_replace(col, _SCHEME, "")


def strip_scheme(path: str) -> str:
    """Python counterpart of :func:`path_part` for a configured root."""
    return re.sub(_SCHEME, "", path).rstrip("/")


def display_path(col: Column, root: str | None = None, alias: str | None = None, decode: bool = True) -> Column:
    """Decoded path of a file, optionally re-rooted.

    With ``root`` and ``alias``, a file below ``root`` is reported as
    ``alias`` followed by its path relative to ``root``; this keeps reports
    stable when the same landing zone is mounted at different places.
    """
    path = decoded(path_part(col)) if decode else path_part(col)
    if root is None or alias is None:
        return path
    base = strip_scheme(root)
    alias = alias.rstrip("/")
    return F.when(
        path.startswith(base + "/"), F.concat(F.lit(alias), F.substring(path, len(base) + 1, 1 << 30))
    ).otherwise(path)
