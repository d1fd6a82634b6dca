"""Typed access to VARIANT fields of decoded JSON.

A JSON integer parses to a BIGINT variant, a number with a fraction or an
exponent to DECIMAL or DOUBLE, and a quoted number stays a STRING, so the
JSON type of a field is checked exactly without a second parse (see
``schema_of_variant`` in the decoder).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column | str, path: str) -> Column:
    """The sub-value at ``path`` as a variant; SQL null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def prefer(first: Column, second: Column) -> Column:
    """``first`` when present and not JSON null, else ``second``."""
    return F.when(present(first), first).otherwise(second)
