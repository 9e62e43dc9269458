"""Wire formats of the broker payloads, handled with built-in expressions only.

Payloads are JSON objects, or - from older producers - the text of a Python dict
display: single-quoted strings (double-quoted when they hold an apostrophe), ``None``,
``True``, ``False``, float guests and ``datetime.date(y, m, d)`` calls. Legacy text is
rewritten to JSON by splitting it into tokens with one regular expression and mapping
each token; text that is not made entirely of such tokens is not legacy. Nothing is
ever evaluated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a Python dict display: quoted strings, date calls, numbers, constants,
# punctuation and white space.
LEGACY_TOKEN = (
    r"(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|datetime\.date\(\s*\d+\s*,\s*\d+\s*,\s*\d+\s*\)"
    r"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
    r"|None|True|False"
    r"|[{}\[\]:,]"
    r"|\s+"
)

# Escapes that differ between Python string displays and JSON strings. Each pattern
# only matches where the backslash is not itself escaped.
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"


# A Python escape of eight digits, an escaped character, or text without either.
_LONG_ESCAPE = r"(?s)\\U(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4}|\\.|[^\\]++"


def _characters(body: Column) -> Column:
    """Eight-digit escapes, which JSON lacks, as the characters they stand for."""
    pieces = F.regexp_extract_all(body, F.lit(_LONG_ESCAPE), F.lit(0))
    short = lambda p: F.concat(F.lit("\\u"), F.right(p, F.lit(4)))
    long = lambda p: F.decode(F.unhex(F.right(p, F.lit(8))), "UTF-32")
    written = F.transform(pieces, lambda p: F.when(~p.startswith("\\U") | (F.length(p) < 10), p).when(p.startswith("\\U0000"), short(p)).otherwise(long(p)))
    return F.when(body.contains("\\U"), F.array_join(written, "")).otherwise(body)


def _json_string_body(text: Column, quote: str) -> Column:
    body = _characters(text)
    if quote == "'":
        body = F.regexp_replace(body, _UNESCAPED + '"', r'$1\\"')
    body = F.regexp_replace(body, _UNESCAPED + r"\\'", "$1'")
    written = F.regexp_replace(body, _UNESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    return F.when(text.contains("\\") | text.contains('"'), written).otherwise(text)


def _pad(digits: Column, width: int) -> Column:
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def _date_call_as_json(token: Column) -> Column:
    parts = r"\(\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*\)"
    y, m, d = (F.regexp_extract(token, parts, i) for i in (1, 2, 3))
    return F.concat(F.lit('"'), _pad(y, 4), F.lit("-"), _pad(m, 2), F.lit("-"), _pad(d, 2), F.lit('"'))


def _token_as_json(t: Column) -> Column:
    body = F.substring(t, F.lit(2), F.length(t) - 2)
    return (
        F.when(t.startswith("'"), F.concat(F.lit('"'), _json_string_body(body, "'"), F.lit('"')))
        .when(t.startswith('"'), F.concat(F.lit('"'), _json_string_body(body, '"'), F.lit('"')))
        .when(t.startswith("datetime"), _date_call_as_json(t))
        .when(t == "None", F.lit("null"))
        .when(t == "True", F.lit("true"))
        .when(t == "False", F.lit("false"))
        .otherwise(t)
    )


def _legacy_tokens_as_json(text: Column) -> Column:
    """The token-wise JSON rewrite of ``text``, or null when ``text`` is not all tokens or nests a dict."""
    tokens = F.regexp_extract_all(text, F.lit(LEGACY_TOKEN), F.lit(0))
    whole = (F.array_join(tokens, "") == text) & (F.size(F.filter(tokens, lambda t: t == "{")) == 1)
    return F.when(whole, F.array_join(F.transform(tokens, _token_as_json), ""))


_JSON_SPACE = " \t\r\n"
_QUOTED_KEY = r"^[ \t\r\n]*+\{[ \t\r\n]*+'"


def _braced(text: Column) -> Column:
    """The text, without surrounding JSON white space, starts with ``{`` and ends with ``}``."""
    bare = F.btrim(text, F.lit(_JSON_SPACE))
    return bare.startswith("{") & bare.endswith("}")


def single_value(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; null if it is malformed or anything follows.

    The parser stops after the first value. Set into a list and into an object, text that
    goes on breaks at least one of them or adds a list element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & held.isNotNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


# The fields that payloads are read for.
FIELDS = ["customer_id", "hotel_viewed", "location", "check_in_date", "check_out_date", "guests",
          "likes_itinerary", "dislikes_itinerary", "feedback_likes", "feedback_dislikes"]
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LONG_ID = r'(?<!\\)("customer_id"\s*+:\s*+)(-?+[1-9][0-9]{37,}+)(?=\s*+[,}])'


def _within(before: str, text: Column, after: str, schema: str) -> Column:
    """Field ``v`` of ``text`` set into an object; null unless all of it could be read."""
    read = F.from_json(F.concat(F.lit(before), text, F.lit(after)), f"v {schema}, _corrupt_record string", _STRICT)
    return F.when(read["_corrupt_record"].isNull(), read["v"])


def _alone(text: Column) -> Column:
    """``text`` is one JSON value, whatever keys it repeats."""
    return (F.size(_within('{"v":[', text, "]}", "array<string>")) == 1) & (F.size(_within('{"v":{"v":', text, "}}", "map<string,string>")) == 1)


def _last_of_repeated(text: Column) -> Column:
    """The known fields of an object as a variant; of a repeated key the last value counts.

    The variant parser takes no repeated keys, so this reads what it refuses.
    """
    fields = _within('{"v":', text, "}", f"struct<{','.join(f'{name}:variant' for name in FIELDS)}>")
    present = F.filter(F.array(*[F.struct(F.lit(name).alias("key"), fields[name].alias("value")) for name in FIELDS]), lambda e: e["value"].isNotNull())
    return F.when(_alone(text) & fields.isNotNull(), F.to_variant_object(F.map_from_entries(present)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _exact_ids(text: Column) -> Column:
    """Customer ids of more than 37 digits as text, since a variant would round them."""
    return F.regexp_replace(text, _LONG_ID, r'$1"$2"')


def object_value(text: Column) -> Column:
    """The JSON object that ``text`` holds, as a variant; null for anything else."""
    return _once(_exact_ids(text), lambda t: F.when(_braced(t), F.coalesce(single_value(t), _last_of_repeated(t))))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else."""
    return (_braced(text) & (single_value(text).isNotNull() | _alone(text))).eqNullSafe(True)


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one JSON value (object, array or scalar) with nothing after it."""
    return (single_value(text).isNotNull() | _alone(text)).eqNullSafe(True)


def legacy_as_json(text: Column) -> Column:
    """JSON text for a Python dict display, or null when ``text`` is not one."""
    converted = _legacy_tokens_as_json(text)
    return F.when(is_json_object(converted), converted)


def parse_payload(text: Column) -> Column:
    """The payload as a variant: a JSON object as is, legacy text rewritten, else null.

    The legacy rewrite only runs for text between braces that is not valid JSON, so current
    payloads are never split into tokens. Repeated keys are looked for last.
    """

    def other(t: Column) -> Column:
        legacy = _exact_ids(_legacy_tokens_as_json(t))
        return _once(legacy, lambda rewritten: F.coalesce(single_value(rewritten), _last_of_repeated(t), _last_of_repeated(rewritten)))

    # a parser that fails is slow, and no JSON object starts with a single-quoted key
    as_json = lambda t: F.when(~t.rlike(_QUOTED_KEY), single_value(t))
    return _once(_exact_ids(text), lambda t: F.when(_braced(t), F.coalesce(as_json(t), other(t))))


def payload_json(text: Column) -> Column:
    """The JSON object text of a payload: JSON as is, legacy text converted, else null."""
    return F.when(is_json_object(text), text).otherwise(legacy_as_json(text))


# Type names reported by ``schema_of_variant`` for a field.
def field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    """The key is present (its value may be JSON null)."""
    return field(v, key).isNotNull()


def field_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(field(v, key))


def is_null_value(v: Column, key: str) -> Column:
    return field_type(v, key) == "VOID"


def is_integer_or_text(v: Column, key: str) -> Column:
    """Text, or a number written without a point; only integers beyond 64 bits have a decimal type of 19 digits or more."""
    return field_type(v, key).rlike(r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[23]\d),0\))$")


def is_text_or_null(v: Column, key: str) -> Column:
    return field_type(v, key).isin("STRING", "VOID")


def is_number_or_null(v: Column, key: str) -> Column:
    return field_type(v, key).rlike(r"^(VOID|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$")


def is_bool_or_null(v: Column, key: str) -> Column:
    return field_type(v, key).isin("BOOLEAN", "VOID")


def is_text_list_or_null(v: Column, key: str) -> Column:
    """JSON null, or an array whose elements are all strings (an empty array included)."""
    items = F.try_variant_get(v, f"$.{key}", "array<string>")
    t = field_type(v, key)
    return (t == "VOID") | (t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(items, lambda x: x.isNull()))


def text_of(v: Column, key: str) -> Column:
    """A string field as text, an integer field as its decimal digits; null otherwise."""
    return F.try_variant_get(v, f"$.{key}", "string")


def iso_date(v: Column, key: str) -> Column:
    """A date from exactly ``YYYY-MM-DD`` text; other values and impossible dates give null."""
    raw = F.when(field_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))
    return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
