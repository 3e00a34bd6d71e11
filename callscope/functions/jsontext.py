"""Strict JSON parsing and typed field access on parsed values.

Spark's ``try_parse_json`` stops after the first complete value, so
``{"a":1} x`` parses.  Parsing the text as the first element of an array that
ends with the text's own digest closes that gap: text that is exactly one JSON
value (plus surrounding white space) gives that value and the digest.  Any
trailing content breaks the array, and text that closes the array itself
cannot hold its own digest.  Duplicate keys need the session
setting ``spark.sql.variant.allowDuplicateKeys`` (see ``callscope.session``);
the last value wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _items(text: Column) -> Column:
    """The elements of the array made of ``text`` and its digest; NULL when it is not well-formed."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    return F.try_variant_get(wrapped, "$", "array<variant>")


def _only_value(items: Column, text: Column) -> Column:
    """Of ``items`` made from ``text``, the value that is the whole text; NULL when there is none."""
    digest = F.try_variant_get(F.get(items, F.lit(1)), "$", "string")
    return F.when((F.size(items) == 2) & (digest == F.md5(text)), F.get(items, F.lit(0)))


def is_json(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON value (surrounding white space allowed); NULL text gives false."""
    return parse_strict(text).isNotNull()


def parse_strict(text: Column) -> Column:
    """The parsed value as a VARIANT, or NULL when ``text`` is not exactly one JSON value."""
    return _only_value(_items(text), text)


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus ``out``: ``text`` parsed strictly (see ``parse_strict``), once.

    The parse is produced by a one-row generator.  Catalyst does
    not push a filter on a generator's output beneath the generator, so a
    later filter on the parsed value (say, on its kind) cannot be moved below
    the parse and repeat it, or run it ahead of a repartition that spreads
    the parsing work.
    """
    staged = df.select("*", F.inline(F.array(F.struct(_items(F.col(text)).alias("_items")))))
    return staged.select(*df.columns, _only_value(F.col("_items"), F.col(text)).alias(out))


# JSON white space, then an opening brace: a well-formed text starting so is an object.
OBJECT_TEXT = r"^[ \t\n\r]*\{"


def text_is_object(text: Column) -> Column:
    """For text already known to be one JSON value: whether that value is an object (no re-scan of the value)."""
    return F.regexp_like(text, F.lit(OBJECT_TEXT))


def field(v: Column, key: str) -> Column:
    """The member ``key`` of object ``v`` as a VARIANT; SQL NULL when absent, a JSON null stays a VARIANT null."""
    return F.variant_get(v, f"$.{key}", "variant")


def kind(v: Column) -> Column:
    """The JSON type name of ``v`` (STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, ARRAY<...>, VOID ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("OBJECT")), F.lit(False))



def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))



def as_string(v: Column) -> Column:
    """The string value of ``v``, NULL unless ``v`` is a JSON string."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))



def member_string(v: Column, key: str) -> Column:
    return as_string(field(v, key))
