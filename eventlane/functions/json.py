"""JSON reading with the semantics of Python's `json` module, on the JVM.

The events were written and validated by Python code, so "is this a JSON object"
must mean what `json.loads` means: RFC 8259, plus the bare numbers NaN,
Infinity and -Infinity, plus repeated keys (the last one wins), and nothing
after the value but white space (space, tab, CR, LF).

Spark's `try_parse_json` is close but differs in two ways, both handled here
with built-in expressions so parsing stays inside whole-stage code generation:

* It rejects NaN and the infinities.  Lines that mention them get those bare
  tokens (outside of strings) replaced by a non-integer number before parsing,
  so they still parse and still count as numbers, never as strings or longs.
* It stops after the first value and ignores what follows.  Trailing text is
  caught by parsing the text twice more, once inside `[...]` and once as the
  value of `{"k": ...}`.  Text after the value that starts with `]` survives the
  first wrapper only, text that starts with `}` the second only, a `,` shows up
  as a second array element, and anything else breaks both.

Typed access (`string_at`, `long_at`) follows the events' rules: a string field
takes only a JSON string, a long field only a JSON integer within 64 bits; any
other JSON value, JSON null or an absent key gives SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's json module treats only these four characters as white space.
JSON_WHITESPACE_CLASS = "[ \\t\\r\\n]"

# A JSON string token, or a bare NaN / Infinity / -Infinity token standing where a
# value can stand: after the start, '[', ',' or ':' (and white space), and before
# white space, ',', ']', '}' or the end.
_STRING_OR_NONFINITE = (
    '("(?:[^"\\\\]++|\\\\.)*+")'
    "|((?:^|[\\[,:])[ \\t\\r\\n]*)(-?Infinity|NaN)(?=[ \\t\\r\\n,\\]}]|$)"
)
_MARK = "\u0001"
# Stand-ins for the non-finite numbers while Spark parses: 38-digit decimals
# (never integers, so typed reads treat them as the numbers they are), which
# json_text turns back into NaN, Infinity and -Infinity on output.
_STANDINS = {
    "NaN": "0.31415926535897932384626433832795028841",
    "Infinity": "0.14142135623730950488016887242096980785",
    "-Infinity": "-0.27182818284590452353602874713526624977",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace_nonfinite(text: Column) -> Column:
    """Replace bare NaN/Infinity tokens outside strings by a finite non-integer."""
    out = F.regexp_replace(text, _STRING_OR_NONFINITE, "$1$2" + _MARK + "$3")
    for token in ("-Infinity", "Infinity", "NaN"):
        out = F.regexp_replace(out, _MARK + token, _STANDINS[token])
    return F.regexp_replace(out, _MARK, "")


def json_text(v) -> Column:
    """Compact JSON text of a parsed VARIANT (or map of VARIANTs), non-finite numbers restored."""
    out = F.to_json(_col(v))
    restored = out
    for token in ("-Infinity", "Infinity", "NaN"):
        digits = _STANDINS[token].replace(".", "\\.")
        restored = F.regexp_replace(restored, "(?<![0-9.])" + digits + "(?![0-9])", token)
    return F.when(out.rlike("0\\.(31415926535897932384626433832795028841|14142135623730950488016887242096980785"
                            "|27182818284590452353602874713526624977)"), restored).otherwise(out)


def _python_compatible_text(text: Column) -> Column:
    """Text that Spark's parser accepts exactly when Python's would.

    A raw U+0001 can never be part of valid JSON, so lines holding one are left
    as they are (and stay invalid) instead of being marked.
    """
    needs_fix = text.rlike("NaN|Infinity") & ~text.contains(_MARK)
    return F.when(needs_fix, _replace_nonfinite(text)).otherwise(text)


def _parse_prepared(t: Column) -> Column:
    """Parse text already passed through _python_compatible_text."""
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    single = in_array.isNotNull() & F.variant_get(in_array, "$[1]", "variant").isNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
    first = F.variant_get(in_array, "$[0]", "variant")
    return F.when(single, F.when(in_object.isNotNull(), first))


def parse_json_text(text) -> Column:
    """Parse JSON text into a VARIANT; null when Python's json would reject it.

    The value is the single element of `[text]`; the `{"k": text}` parse only
    confirms that nothing follows it.  Requires
    spark.sql.variant.allowDuplicateKeys=true (see eventlane.configure) so that
    a repeated key keeps its last value instead of failing the parse.
    """
    return _parse_prepared(_python_compatible_text(_col(text)))


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column `name` = expr, evaluated once per row and kept as a column.

    The optimizer pushes filters below the projection that computes their
    inputs by substituting the expression, so a filter on a costly derived
    value re-evaluates it (and long substituted expressions produce methods
    too large for the JIT).  A one-row generator is a boundary filters do not
    cross: the value is computed once, and later steps read the column.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_parsed_json(df: DataFrame, text, name: str = "parsed") -> DataFrame:
    """Add column `name`: parse_json_text(text), parsed exactly once per row.

    The optimizer pushes filters below the projection that computes their
    inputs, substituting the expression; a filter on the parsed value would
    then parse every row twice (once to filter, once to project).  Producing
    the value from a one-row generator keeps it a materialized column that
    later filters read instead of recomputing.
    """
    tmp = "_" + name + "_text"
    staged = compute_once(df, tmp, _python_compatible_text(_col(text)))
    return compute_once(staged, name, _parse_prepared(F.col(tmp))).drop(tmp)


def _schema(v: Column) -> Column:
    return F.schema_of_variant(v)


def value_kind(v) -> Column:
    """Kind of a parsed VARIANT: object, array, string, number, boolean or null.

    SQL null (an absent value) gives SQL null.
    """
    v = _col(v)
    s = _schema(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def json_kind(text) -> Column:
    """Kind of JSON text: one of value_kind's kinds, or 'malformed'."""
    parsed = parse_json_text(text)
    return F.when(parsed.isNull(), "malformed").otherwise(value_kind(parsed))


def is_blank(text) -> Column:
    """Empty or only JSON white space (space, tab, CR, LF)."""
    return _col(text).rlike("^" + JSON_WHITESPACE_CLASS + "*\\z")


def line_verdict(text, parsed=None) -> Column:
    """'blank', 'object', 'not_object' or 'malformed' for one landing-file line."""
    text = _col(text)
    parsed = parse_json_text(text) if parsed is None else _col(parsed)
    return (
        F.when(is_blank(text), "blank")
        .when(parsed.isNull(), "malformed")
        .when(is_object(parsed), "object")
        .otherwise("not_object")
    )


def _path(key_path: str) -> str:
    """JSON path for a dotted key path; every key is quoted so '-' is allowed."""
    return "$" + "".join("['" + k + "']" for k in key_path.split("."))


def at(v, key_path: str) -> Column:
    """The VARIANT at a dotted key path, or SQL null when any step is missing."""
    return F.variant_get(_col(v), _path(key_path), "variant")


def string_at(v, key_path: str) -> Column:
    """A JSON string at the path, unchanged; null for any other value."""
    return F.when(_schema(at(v, key_path)) == "STRING", F.variant_get(_col(v), _path(key_path), "string"))


def long_at(v, key_path: str) -> Column:
    """A JSON integer within 64 bits at the path; null for any other value."""
    return F.when(_schema(at(v, key_path)) == "BIGINT", F.variant_get(_col(v), _path(key_path), "bigint"))


def is_object(v) -> Column:
    """True for a JSON object; a typed read into an empty struct succeeds only for objects."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def is_object_at(v, key_path: str | None = None) -> Column:
    """True when the value (or the value at the path) is a JSON object."""
    if key_path is None:
        return is_object(v)
    return F.try_variant_get(_col(v), _path(key_path), "struct<>").isNotNull()


def object_keys_count(v) -> Column:
    """Number of distinct top-level keys of an object VARIANT."""
    return F.size(F.map_keys(_col(v).cast("map<string,variant>")))


def has_key(v, key: str) -> Column:
    """True when the object holds the key, whatever its value (JSON null too)."""
    return at(v, key).isNotNull()


def variant_text(v) -> Column:
    """Compact JSON text of a VARIANT."""
    return json_text(v)


def trim_space(c) -> Column:
    """Text without leading and trailing white space (space, tab, CR, LF, form feed, vertical tab)."""
    return F.regexp_replace(_col(c), "^\\s+|\\s+\\z", "")
