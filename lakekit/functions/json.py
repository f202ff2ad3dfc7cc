"""JSON ``Column`` expressions over Spark's VARIANT type.

Text is parsed once per row into a variant (``try_parse_json``); fields are
then read by path without re-parsing.  Documents that are not JSON objects
(truncated lines, arrays, scalars) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of a type-tagged number wrapper, e.g. {"$numberDouble": "9.12"}; each
# tag may appear with or without the leading '$'.
NUMBER_TAGS = ["$numberDouble", "numberDouble", "$numberInt", "numberInt", "$numberLong", "numberLong"]
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Keys of a date wrapper, e.g. {"$date": {"$numberLong": "1705363200000"}}.
DATE_TAGS = ["$date", "date"]
# A number outside quotes, and what stands between it and the number before it.
NUMBERS = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Private-use character that marks a number kept as text.
MARK = "\ue000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text) -> Column:
    """VARIANT of a text that is one JSON object and nothing else, otherwise NULL.

    The parser ignores what follows a value, so the text is read as the only
    element of an array, and as the only value of an object: nothing but a
    complete value can stand in both places.
    """
    t = _col(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    complete = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.when(F.ltrim(t).startswith("{") & alone & complete, F.try_variant_get(parsed, "$[0]", "variant"))


def path_key(path: str, key: str) -> str:
    """``path`` extended by object key ``key`` (bracket form, safe for '$' and '.')."""
    return f'{path}["{key}"]'


def vget(v, path: str, dtype: str) -> Column:
    """Value at ``path`` cast to ``dtype``; NULL when absent or not castable."""
    return F.try_variant_get(_col(v), path, dtype)


def wrapped_number_text(v, path: str) -> Column:
    """Text held by a number wrapper at ``path`` (any tag form), else NULL."""
    return F.coalesce(*[vget(v, path_key(path, tag), "string") for tag in NUMBER_TAGS])


def unwrap_number(v, path: str, dtype: str = "double", bare: bool = True) -> Column:
    """A number stored as a wrapper, a bare JSON number or (with ``bare``) a numeric string.

    Text that is not a plain decimal number, and booleans, give NULL.
    """
    number = lambda text: F.when(text.rlike(NUMBER_TEXT), text).try_cast(dtype)
    wrapped = number(wrapped_number_text(v, path))
    if not bare:
        return wrapped
    return F.coalesce(wrapped, number(vget(v, path, "string")))


def unwrap_date(v, path: str) -> Column:
    """Timestamp from epoch milliseconds in a date wrapper (``date`` or ``$date``) at ``path``."""
    millis = F.coalesce(*[wrapped_number_text(v, path_key(path, tag)).try_cast("bigint") for tag in DATE_TAGS])
    return F.timestamp_millis(millis)


def feature_value(record, name: str, name_field: str = "FeatureName", value_field: str = "ValueAsString") -> Column:
    """Value of the first entry named ``name`` in a list of (name, value) structs, as text; NULL if absent."""
    r = _col(record)
    return F.try_element_at(F.filter(r, lambda e: e[name_field] == F.lit(name)), F.lit(1))[value_field]


def member_texts(text) -> Column:
    """Top-level members of a JSON object as a map of texts; an empty map for anything else.

    Text is decoded; numbers, true and false stay as written; objects and arrays
    become JSON without blanks between their parts.  Members that are null are left out.
    """
    # The parser would write 1.50 as 1.5, so it is given numbers as marked texts.
    marked = F.regexp_replace(_col(text), NUMBERS, f'$1"{MARK}$2"')
    kinds = F.transform_values(json_object(text).cast("map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    unmarked = lambda v: F.regexp_replace(v, f'"{MARK}(-?[0-9][0-9.eE+-]*)"', "$1")
    member = lambda kind, v: F.when(kind.rlike("^(OBJECT|ARRAY)"), unmarked(v)).when(kind.isin("STRING", "BOOLEAN"), v).otherwise(F.substr(v, F.lit(2)))

    def members(parsed: Column) -> Column:
        texts = F.transform_values(parsed["texts"], lambda k, v: member(parsed["kinds"][k], v))
        return F.when(parsed["kinds"].isNotNull(), F.map_filter(texts, lambda _, v: v.isNotNull()))

    # As the element of an array, what was parsed has a name and is not parsed again for every member.
    parsed = F.array(F.struct(kinds.alias("kinds"), F.from_json(marked, "map<string,string>").alias("texts")))
    return F.coalesce(F.transform(parsed, members)[0], F.create_map().cast("map<string,string>"))
