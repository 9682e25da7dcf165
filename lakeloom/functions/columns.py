"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (Java regex, Unicode classes).
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number written as text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only strips U+0020)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | col.rlike(r"(?U)^\s*$")


def to_int_id(col: Column) -> Column:
    """Convert a text id to a 32-bit integer, or null when it does not convert.

    After removing surrounding white space the text must be ASCII digits;
    leading zeros are allowed and the value must fit a signed 32-bit int.
    Signs, decimals and letters do not convert.
    """
    s = strip_unicode(col)
    # try_cast gives null on overflow instead of raising under ANSI mode.
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def int_id_reason(col: Column) -> Column:
    """Why a text id does not convert: null_id, empty_id or not_integer (null when it does)."""
    s = strip_unicode(col)
    return (F.when(col.isNull(), F.lit("null_id"))
            .when(s == "", F.lit("empty_id"))
            .when(to_int_id(col).isNull(), F.lit("not_integer")))


def single_json(col: Column) -> Column:
    """Parse text holding exactly one standard JSON value into a VARIANT.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so the text is parsed wrapped as ``[s]`` and as ``[s,0]``: both parse the
    same prefix, so the wrappers hold one and two elements only when ``s``
    is a single value with nothing after it.  Repeated keys keep the last
    value when ``spark.sql.variant.allowDuplicateKeys`` is true.
    """
    w1 = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    w2 = F.try_parse_json(F.concat(F.lit("["), col, F.lit(",0]")))
    n1 = F.array_size(F.try_variant_get(w1, "$", "array<variant>"))
    n2 = F.array_size(F.try_variant_get(w2, "$", "array<variant>"))
    return F.when((n1 == 1) & (n2 == 2), F.variant_get(w1, "$[0]", "variant"))


# Stands before a number that is kept as text; a private-use character, which texts don't hold.
_NUMBER = "\ue000"
# Strings and other text up to the next number outside of strings, from where the last match ended.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def with_numbers_as_text(json: Column) -> Column:
    """JSON text with its numbers as marked strings, so that parsing doesn't rewrite ``1e3`` or ``1.50``.

    Read parts of it as strings by ``from_json`` and turn them back with :func:`exact_json`.
    """
    return F.regexp_replace(json, _NEXT_NUMBER, f'$1"{_NUMBER}$2"')


def exact_json(part: Column) -> Column:
    """Compact JSON text of a value of :func:`with_numbers_as_text`: keys in their order, numbers as written."""
    return F.regexp_replace(part, f'"?{_NUMBER}([0-9.eE+-]++)"?', "$1")


# JSON kind of each leading type word that ``schema_of_variant`` reports for parsed JSON.
_VARIANT_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
                  "VOID": "null", "BIGINT": "number", "INT": "number", "SMALLINT": "number",
                  "TINYINT": "number", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number"}


def variant_kind(v: Column) -> Column:
    """Coarse JSON type of a VARIANT: object, array, string, number, boolean, null (SQL null for SQL null).

    The value is referenced once, so that plans which substitute this
    expression into later filters stay small.
    """
    tag = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    kinds = F.create_map(*[F.lit(x) for kv in _VARIANT_KINDS.items() for x in kv])
    return F.try_element_at(kinds, F.coalesce(tag, F.lit("")))


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, JSON null as SQL null, the rest compact JSON."""
    kind = variant_kind(v)
    return (F.when(kind == "string", F.try_variant_get(v, "$", "string"))
            .when(kind == "null", F.lit(None))
            .otherwise(F.to_json(v)))


def utc_date(col: Column) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC for these jobs)."""
    return F.to_date(col)
