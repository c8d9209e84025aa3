"""Loose-JSON helpers over Spark's VARIANT type.

Documents and list pages arrive as text whose fields change type from row to row (ids as
numbers or digit strings, values as text, numbers, lists or objects, responses as objects or
strings holding one). ``try_parse_json`` keeps the JSON type of every field, so these helpers
can apply the loaders' rules per field without a Python UDF.

Each helper takes the field's VARIANT and, optionally, its precomputed ``kind``. Jobs that
read many members call :func:`with_members` first, which extracts each member and its kind
once into columns, so later rules reuse them instead of re-deriving them per rule (this
keeps generated code small enough for whole-stage codegen).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import col_of

_SCALARS = ("string", "int", "number", "bool")


# A VARIANT holds at most 128 MiB; text from this size on that doesn't parse may be sound JSON that is too large.
LARGE_TEXT = 100_000_000


def parse(c) -> Column:
    """Text to VARIANT; null when the text is not JSON. Very large text that can't be parsed is an error, not a null."""
    c = col_of(c)
    too_large = F.raise_error(F.concat(F.lit("JSON text too large to parse, bytes: "), F.octet_length(c).cast("string")))
    return F.coalesce(F.try_parse_json(c), F.when(F.octet_length(c) >= LARGE_TEXT, too_large).cast("variant"))


# Marks a number that stands in quotes only so that its digits survive Spark's JSON reader; a private-use character.
NUMBER_MARK = "\ue000"
# Whole numbers pass the reader unchanged; only texts where another number may stand outside strings need the marks.
_ALTERED_NUMBER = r'[:,\[][ \t\r\n]*(?:-?[0-9]+[.eE]|-0)'
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Passes over strings and whole numbers, so a match reaches to the next number that needs marks.
_BARE_ALTERED_NUMBER = (r'\G([^"0-9-]*+(?:(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:-?[1-9][0-9]*+|0)(?![.eE]))[^"0-9-]*+)*+)'
                        r'(-?[0-9][0-9.eE+-]*+)')
_MARKED = f'$1"{NUMBER_MARK}$2{NUMBER_MARK}"'


def quote_numbers(text) -> Column:
    """JSON text with every number outside strings quoted and marked. Reading text fields with ``from_json`` passes
    numbers through a double, which alters ``1.50``, ``1e3`` and long fractions; marked ones keep their spelling."""
    return F.regexp_replace(col_of(text), _BARE_NUMBER, _MARKED)


def quote_altered_numbers(text) -> Column:
    """The same for text of a list or object, but whole numbers stay as they are. For readers that need only the spelling:
    without the marks, the number ``0`` and the text ``"0"`` read the same."""
    text = col_of(text)
    return F.when(text.rlike(_ALTERED_NUMBER), F.regexp_replace(text, _BARE_ALTERED_NUMBER, _MARKED)).otherwise(text)


def unquote_numbers(text) -> Column:
    """Text read from a document with quoted numbers, as it stands in the original.

    Only marks around a whole number go: alone, or in quotes within a list or object. Others are the text's own.
    """
    text = col_of(text)
    marked = f"{NUMBER_MARK}(-?[0-9][0-9.eE+-]*+){NUMBER_MARK}"
    return F.when(text.contains(NUMBER_MARK), F.regexp_replace(text, f'^{marked}$|"{marked}"', "$1$2")).otherwise(text)


def shortest_number(v) -> Column:
    """A JSON number as the shortest text that reads back as the same double; whole numbers without a point."""
    v = col_of(v)
    number = F.try_variant_get(v, "$", "double")
    # Smaller numbers are written with an exponent.
    exact = F.when(F.abs(number) >= 1e-4, number.cast("string").try_cast("decimal(38,21)"))
    plain = F.rtrim(exact.cast("string"), F.lit("0"))
    whole = F.when(F.abs(number) < 1e18, F.when(number == F.floor(number), number.cast("bigint").cast("string")))
    return F.coalesce(whole, plain, number.cast("string"))


def canonical_list_or_object(c) -> Column:
    """One spelling for all texts of the same JSON list or object: keys sorted, no white space, numbers by value. Null for
    any other text."""
    c = col_of(c)
    text = F.to_json(F.when(c.rlike(r"^[ \t\r\n]*[\[{]"), F.try_parse_json(c)))
    # Numbers with an exponent come out as doubles. Strings are matched whole, so what they hold stays.
    return F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|(?<=[0-9])\.0(?![0-9E])', "$1")


def is_object_text(c) -> Column:
    """True when the text parses as a JSON object."""
    c = col_of(c)
    return F.coalesce(c.rlike(r"^[ \t\r\n]*\{") & parse(c).isNotNull(), F.lit(False))


def field(v, name: str) -> Column:
    """A member of a VARIANT object as VARIANT; SQL null when absent or not an object."""
    return F.try_variant_get(col_of(v), f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


# First three letters of ``schema_of_variant`` -> coarse kind (the prefixes are unique).
# Integers beyond bigint range are decimals with scale 0 and count as numbers.
_KIND_BY_PREFIX = {
    "VOI": "null", "STR": "string", "BOO": "bool",
    "TIN": "int", "SMA": "int", "INT": "int", "BIG": "int",
    "DEC": "number", "DOU": "number", "FLO": "number",
    "ARR": "array", "OBJ": "object",
}


def kind(v) -> Column:
    """Coarse JSON type: null (JSON null), string, int, number, bool, array, object.

    SQL null when the member is absent. The variant's schema is computed once per value.
    """
    head = F.substring(F.schema_of_variant(col_of(v)), 1, 3)
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_BY_PREFIX.items() for x in kv])
    return F.try_element_at(lookup, head)


def with_members(df: DataFrame, src: str, names, prefix: str) -> DataFrame:
    """Add ``{prefix}{name}`` (member VARIANT) and ``{prefix}{name}_k`` (its kind) columns."""
    df = df.select("*", *[field(F.col(src), n).alias(f"{prefix}{n}") for n in names])
    return df.select("*", *[kind(F.col(f"{prefix}{n}")).alias(f"{prefix}{n}_k") for n in names])


def member(prefix: str, name: str):
    """The (VARIANT, kind) column pair added by :func:`with_members`."""
    return F.col(f"{prefix}{name}"), F.col(f"{prefix}{name}_k")


def _k(v, k):
    return kind(v) if k is None else k


def is_given(k: Column) -> Column:
    """Present and not JSON null."""
    return k.isNotNull() & (k != "null")


def as_string(v) -> Column:
    return F.try_variant_get(col_of(v), "$", "string")


def int_or_digits(v, k=None) -> Column:
    """A JSON integer, or a string of ASCII digits, as bigint; else null."""
    v = col_of(v)
    k = _k(v, k)
    s = as_string(v)
    return (F.when(k == "int", F.try_variant_get(v, "$", "bigint"))
            .when((k == "string") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint")))


def json_int(v, k=None) -> Column:
    """A JSON integer as bigint; anything else null."""
    v = col_of(v)
    return F.when(_k(v, k) == "int", F.try_variant_get(v, "$", "bigint"))


def truthy(v, k=None) -> Column:
    """Python truthiness of a parsed JSON value; absent and null are false."""
    v = col_of(v)
    k = _k(v, k)
    return (F.when(~is_given(k) | k.isNull(), False)
            .when(k == "bool", F.try_variant_get(v, "$", "boolean"))
            .when(k.isin("int", "number"), F.try_variant_get(v, "$", "double") != 0)
            .when(k == "string", F.length(as_string(v)) > 0)
            .when(k == "array", F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)) > 0)
            .when(k == "object", F.to_json(v) != "{}")
            .otherwise(False))


def present(v, k=None) -> Column:
    """A key is present unless absent, null, 0, false or the empty string."""
    v = col_of(v)
    k = _k(v, k)
    return (F.when(~is_given(k) | k.isNull(), False)
            .when(k == "bool", F.try_variant_get(v, "$", "boolean"))
            .when(k.isin("int", "number"), F.try_variant_get(v, "$", "double") != 0)
            .when(k == "string", F.length(as_string(v)) > 0)
            .otherwise(True))


def text_or_json(v, k=None) -> Column:
    """Strings as they are; other JSON as compact JSON text; null and absent as null."""
    v = col_of(v)
    k = _k(v, k)
    return (F.when(~is_given(k) | k.isNull(), F.lit(None).cast("string"))
            .when(k == "string", as_string(v))
            .otherwise(F.to_json(v)))


def scalar_text(v, k=None) -> Column:
    """Scalars as text (``true``/``false``, numbers by their shortest round-trip text);
    lists and objects as compact JSON; null and absent as null."""
    v = col_of(v)
    k = _k(v, k)
    return (F.when(~is_given(k) | k.isNull(), F.lit(None).cast("string"))
            .when(k.isin("array", "object"), F.to_json(v))
            .otherwise(as_string(v)))


def nested_json(v, k=None) -> Column:
    """JSON text for lists and objects, null for scalars."""
    v = col_of(v)
    return F.when(_k(v, k).isin("array", "object"), F.to_json(v))


def is_scalar(k: Column) -> Column:
    return k.isin(*_SCALARS)


def elements(v) -> Column:
    """A JSON array as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(col_of(v), "$", "array<variant>")


def _members_type(names, texts) -> str:
    return "struct<" + ", ".join(f"`{n}`: {'string' if n in texts else 'variant'}" for n in names) + ">"


def element_members(v, name: str, names, texts=()) -> Column:
    """The named members of each object in the array ``name`` of a VARIANT object, read in one pass.

    An array of structs of VARIANTs, or of text for the members in ``texts``; null in place of an element that is no object.
    """
    return F.try_variant_get(col_of(v), f"$.{name}", f"array<{_members_type(names, texts)}>")


def members_of(v, names, texts=()) -> Column:
    """The same members of one VARIANT object as a struct; null when it is no object."""
    return F.try_variant_get(col_of(v), "$", _members_type(names, texts))


# A fraction, an exponent, ``-0``, a list or an object behind a name: a VARIANT doesn't tell how these were written.
_UNTOLD = rf'(?:"{NUMBER_MARK})?(?:-0|-?[0-9]+[.eE])|[\[{{]'


def needs_written_text(text, nested: bool = False) -> Column:
    """False when the members of a JSON object read the same from a VARIANT as from the text; with ``nested``, the members
    of the objects in its one list."""
    text = col_of(text)
    if not nested:
        return F.coalesce(text.rlike(rf":[ \t\r\n]*(?:{_UNTOLD})"), F.lit(False))
    return F.coalesce(text.rlike(_ALTERED_NUMBER) | text.rlike(r"(?s):[ \t\r\n]*[\[{].*?:[ \t\r\n]*[\[{]"), F.lit(False))


# A list or object of nothing but strings, whole numbers and constants, up to its end.
_PLAIN_MEMBERS = (r'[^"0-9\[\]{}-]*+(?:(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:-?[1-9][0-9]*+|0)(?![.eE]))[^"0-9\[\]{}-]*+)*+[\]}]')


def _member_is(text, names, value: str) -> Column:
    """True when a member of one of these names, at any depth, may have such a value. Each name is searched on its own, as
    patterns that start with fixed text are found much faster. Names may be written with escapes."""
    text = col_of(text)
    found = text.contains("\\u")
    for name in names:
        found = found | text.rlike(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(?:{value})')
    return F.coalesce(found, F.lit(False))


def members_need_written_text(text, names) -> Column:
    """False when the members of these names read the same from a VARIANT as from the text."""
    return _member_is(text, names, r"-0|-?[0-9]++[.eE]|[\[{]")


def members_hold_altered_numbers(text, names) -> Column:
    """False when Spark's JSON reader keeps the spelling of all numbers in the members of these names."""
    return _member_is(text, names, rf"-0|-?[0-9]++[.eE]|[\[{{](?!{_PLAIN_MEMBERS})")


def as_object(v, k=None) -> Column:
    """An element that is an object, or a string holding one, as an object VARIANT; else null."""
    v = col_of(v)
    k = _k(v, k)
    s = as_string(v)
    return (F.when(k == "object", v)
            .when((k == "string") & s.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(s)))
