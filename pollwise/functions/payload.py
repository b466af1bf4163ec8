"""Reading landed JSON bodies as Spark variants.

A body is parsed once with ``try_parse_json`` (NULL for text that is not
JSON) and fields are read with ``try_variant_get``.  A variant keeps the
difference between an absent key (SQL NULL) and a JSON ``null`` (a variant
null), which the payload rules need: a present key with a null value is not
missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST = "end of body"


def parse(body: Column | str) -> Column:
    """Variant of a JSON text, NULL when the text is not JSON.

    The parser stops after the first value, so the text is read as the first
    element of an array: anything that follows the value breaks the array or
    moves its last element.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{_LAST}"]')))
    return F.when(F.try_variant_get(whole, "$[1]", "string") == _LAST, F.try_variant_get(whole, "$[0]", "variant"))


def has_key(parsed: Column, path: str) -> Column:
    """True when ``path`` exists, whatever its value (JSON null included)."""
    return F.try_variant_get(parsed, path, "variant").isNotNull()


def get(parsed: Column, path: str, dtype: str) -> Column:
    """Typed field; NULL when absent, JSON null, or not castable."""
    return F.try_variant_get(parsed, path, dtype)


def get_string(parsed: Column, path: str) -> Column:
    """String field only when the JSON value really is a string."""
    value = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def get_array(parsed: Column, path: str) -> Column:
    """``array<variant>`` when the value at ``path`` is a JSON array, else NULL."""
    return F.try_variant_get(parsed, path, "array<variant>")


def http_ok(status: Column | str) -> Column:
    """HTTP status exactly 200 (NULL counts as not ok)."""
    return F.coalesce(_col(status) == F.lit(200), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
