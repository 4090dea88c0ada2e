"""Column expressions over one quote document (a topic payload or a tick file).

A quote is a JSON object whose fields ``price``, ``currency`` and ``updatedAt``
the jobs use; other fields are ignored and names match case-sensitively. All
three are read as strings first, so a price sent as ``"2345.60"`` or as a bare
number, and a time sent as text or as epoch digits, keep their written form
until :func:`bullion.functions.text.strict_double` types them.

Spark's JSON reader stops after the first complete value, so trailing text such
as ``{...} xyz`` or a second object would pass unnoticed. :func:`is_one_object`
and :func:`parse_documents` close that gap by parsing the text wrapped as an
array element and, where needed, as an object member: trailing text breaks at
least one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.text import strict_double

CORRUPT = "_corrupt_record"

# Strict JSON, except that the number literals NaN and Infinity are accepted.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

QUOTE_FIELDS = f"price STRING, currency STRING, updatedAt STRING, {CORRUPT} STRING"

# Spark hands back a bare NaN / Infinity literal read into a string field in quotes.
_QUOTED_LITERAL = r'^"((NaN)|([+-]?Infinity))"$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quote(text: Column | str) -> Column:
    """Struct of the raw quote fields (all strings) plus the corrupt-record text."""
    return F.from_json(_col(text), QUOTE_FIELDS, JSON_OPTIONS)


def is_one_object(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object, with only white space around.

    ``parsed`` is :func:`parse_quote` of the same text. Blank text, arrays,
    scalars, truncated documents and anything after the object give false.
    """
    t = _col(text)
    as_element = F.from_json(
        F.concat(F.lit("["), t, F.lit("]")), "array<string>", JSON_OPTIONS
    )
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), t, F.lit("}")), f"v STRING, {CORRUPT} STRING", JSON_OPTIONS
    )
    return (
        t.isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT].isNull()
        & F.coalesce(F.size(as_element) == 1, F.lit(False))
        & as_member[CORRUPT].isNull()
        & as_member["v"].isNotNull()
    )


QUOTE_ITEMS = "array<struct<price:string,currency:string,updatedAt:string>>"

# Text after the object can only hide from the one-element-array check when it starts with ']'.
_CLOSE_THEN_BRACKET = r"\}\s*\]"


def parse_documents(df: DataFrame, text: str, fail_with: Column | None = None) -> DataFrame:
    """Parse the JSON text column ``text`` of ``df``, once per row in the common case.

    Adds ``_quote`` (the quote fields as strings) and ``_one_object`` (true when
    the text is exactly one JSON object). The text is parsed as the only
    element of an array of quote objects: that one parse gives the fields,
    rejects scalars, arrays and truncated text, and counts a second value
    after the object as a second element. Text after the object that starts
    with ``]`` closes the array early, so only texts holding ``}`` then ``]``
    are parsed a second time, as an object member.

    The parses run in one projection, then pass a one-row ``inline``:
    Catalyst does not push a filter on generated columns below a generator,
    so a later filter on ``_one_object`` or a quote field reads these columns
    instead of copying the parse into the filter.

    With ``fail_with``, a text that is not exactly one JSON object fails the
    job with that message. The check is part of the parse itself, below the
    generator, so no filter on a quote field can drop the row before it.
    """
    cols = df.columns
    t = F.col(text)
    member = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), f"v STRING, {CORRUPT} STRING", JSON_OPTIONS)
    parsed = df.select(
        *cols,
        F.from_json(F.concat(F.lit("["), t, F.lit("]")), QUOTE_ITEMS, JSON_OPTIONS).alias("_items"),
        F.when(t.rlike(_CLOSE_THEN_BRACKET), member[CORRUPT].isNull() & member["v"].isNotNull())
        .otherwise(F.lit(True))
        .alias("_member_ok"),
    )
    first = F.get(F.col("_items"), 0)
    one_object = (
        t.isNotNull()
        & F.coalesce(F.size("_items") == 1, F.lit(False))
        & first.isNotNull()
        & F.col("_member_ok")
    )
    items = F.col("_items")
    if fail_with is not None:
        items = F.when(F.coalesce(one_object, F.lit(False)), items).otherwise(F.raise_error(fail_with))
    fenced = parsed.select(F.inline(F.array(F.struct(*cols, items.alias("_items"), "_member_ok"))))
    return fenced.select(*cols, first.alias("_quote"), F.coalesce(one_object, F.lit(False)).alias("_one_object"))


def quote_price(parsed: Column) -> Column:
    """The price as a DOUBLE: a JSON number, or a string holding a whole number,
    NaN or Infinity; anything else (``2,345.60``, ``N/A``, null, missing) is NULL."""
    raw = parsed["price"]
    unquoted = F.when(raw.rlike(_QUOTED_LITERAL), F.regexp_extract(raw, _QUOTED_LITERAL, 1)).otherwise(raw)
    return strict_double(unquoted)


def quote_currency(parsed: Column) -> Column:
    """The currency exactly as sent: case and padding kept, NULL when absent."""
    return parsed["currency"]


def quote_time_text(parsed: Column) -> Column:
    """``updatedAt`` as text; a numeric value comes back as its digits."""
    return parsed["updatedAt"]
