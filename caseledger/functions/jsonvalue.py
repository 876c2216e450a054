"""JSON field access and type checks on Spark ``VARIANT`` values.

Webhook bodies are parsed once with ``try_parse_json``. A variant keeps the
difference between an absent key (SQL NULL from ``variant_get``) and an
explicit JSON ``null`` (a variant for which ``is_variant_null`` holds), which
the validators and the assignment rules depend on. JSON types are read with
``schema_of_variant`` on the single field being checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text; NULL for malformed text or repeated keys."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` (e.g. ``$.contact.team``), or NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a variant: STRING, VOID (JSON null), OBJECT<...>, ARRAY<...>, BIGINT, ..."""
    return F.schema_of_variant(v)


def is_null(v: Column) -> Column:
    """The key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def non_null(v: Column) -> Column:
    """The variant itself, or SQL NULL when it is absent or JSON null (JS ``??``)."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), v)


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    """A JSON integral number (no fraction, no exponent form holding a fraction)."""
    return F.coalesce(json_type(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False)) | (
        F.coalesce(json_type(v).startswith("DECIMAL"), F.lit(False))
        & F.coalesce(
            F.try_variant_get(v, "$", "decimal(38,18)")
            == F.try_variant_get(v, "$", "decimal(38,0)").cast("decimal(38,18)"),
            F.lit(False),
        )
    )


def is_string_array(v: Column) -> Column:
    """A JSON array whose every element is a string (an empty array qualifies)."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(
        json_type(v).startswith("ARRAY") & F.forall(items, lambda x: F.coalesce(json_type(x) == "STRING", F.lit(False))),
        F.lit(False),
    )


def as_text(v: Column) -> Column:
    """The string held by a variant; NULL when absent, JSON null or not a string."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def first_non_empty(*values: Column) -> Column:
    """First value that is a non-empty string (JS ``a || b || c``)."""
    return F.coalesce(*[F.nullif(x, F.lit("")) for x in values])
