"""Column expressions over JSON payload text.

Payloads are parsed once into Spark's VARIANT type.  Fields are then read by
path; the helpers below give the payload's fallback semantics, where
``a or b`` moves on to ``b`` when ``a`` is absent, JSON null, ``''``, ``0``,
``false`` or an empty list or object.

Each helper composes SQL text and makes a single ``F.expr`` call when its
inputs are column references (``ref``) or results of other helpers; building
the same expression from many small ``pyspark.sql.functions`` calls costs
hundreds of round trips to the JVM per expression.  Helpers also accept any
other Column, at that cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FALSY_JSON = ["null", '""', "false", "[]", "{}"]
_ZERO_RE = r"^-?0+(\.0+)?([eE][-+]?[0-9]+)?$"


def _lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _mk(sql: str) -> Column:
    c = F.expr(sql)
    c._sql = sql
    return c


def _sql(c) -> str | None:
    # Read the instance dict: Column turns unknown attribute names into field lookups.
    return vars(c).get("_sql") if hasattr(c, "__dict__") else None


def _c(c: Column | str) -> Column:
    return ref(c) if isinstance(c, str) else c


def ref(name: str) -> Column:
    """A column reference the helpers can compose as SQL text."""
    c = F.col(name)
    c._sql = "`" + name.replace("`", "``") + "`"
    return c


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; invalid or truncated text gives NULL."""
    t = _c(text)
    if _sql(t):
        return _mk(f"try_parse_json({_sql(t)})")
    return F.try_parse_json(t)


def vtype(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID for null."""
    if _sql(v):
        return _mk(f"schema_of_variant({_sql(v)})")
    return F.schema_of_variant(v)


def as_object(v: Column) -> Column:
    """The variant when it holds a JSON object, else NULL."""
    if _sql(v):
        return _mk(f"CASE WHEN startswith(schema_of_variant({_sql(v)}), 'OBJECT') THEN {_sql(v)} END")
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def parse_object(text: Column | str) -> Column:
    """Parse JSON text and keep it only when it is an object.

    Valid JSON whose first non-blank character is ``{`` is an object, so the
    type test reads one character instead of walking the parsed document.
    Materialize the result as a column (``with_payload``) when several fields
    are read from it, so the text is parsed once per row.
    """
    t = _c(text)
    if _sql(t):
        return _mk(f"CASE WHEN {_sql(t)} RLIKE {_lit(chr(94) + chr(92) + 's*' + chr(92) + '{')} "
                   f"THEN try_parse_json({_sql(t)}) END")
    return F.when(t.rlike(r"^\s*\{"), F.try_parse_json(t))


def with_payload(df: DataFrame, source: str = "request_data", name: str = "_p") -> DataFrame:
    """Add the parsed payload object of ``source`` as column ``name``."""
    return df.withColumn(name, parse_object(source))


def _path(key: str) -> str:
    """JSON path of a key; dots separate nested keys."""
    parts = key.split(".")
    if all(part.replace("_", "").replace("-", "").isalnum() and "-" not in part for part in parts):
        return "$." + key
    return "$" + "".join("['" + part.replace("'", "\\'") + "']" for part in parts)


def field(obj: Column | str, key: str) -> Column:
    """A field of a payload as a variant; NULL when the key is absent."""
    obj = _c(obj)
    if _sql(obj):
        return _mk(f"try_variant_get({_sql(obj)}, {_lit(_path(key))})")
    return F.try_variant_get(obj, _path(key), "variant")


def _null_sql(v: str) -> str:
    return f"({v} IS NULL OR is_variant_null({v}))"


def is_null_value(v: Column) -> Column:
    """True when the value is absent or JSON null."""
    if _sql(v):
        return _mk(_null_sql(_sql(v)))
    return v.isNull() | F.is_variant_null(v)


def is_string(v: Column) -> Column:
    if _sql(v):
        return _mk(f"coalesce(startswith(to_json({_sql(v)}), '\"'), false)")
    return F.coalesce(F.to_json(v).startswith('"'), F.lit(False))


def is_number(v: Column) -> Column:
    if _sql(v):
        return _mk(f"coalesce(to_json({_sql(v)}) RLIKE '^-?[0-9]', false)")
    return F.coalesce(F.to_json(v).rlike(r"^-?[0-9]"), F.lit(False))


def _text_sql(v: str) -> str:
    return f"CASE WHEN NOT {_null_sql(v)} THEN try_variant_get({v}, '$', 'string') END"


def text_of(v: Column) -> Column:
    """A scalar as text: strings as is, numbers in decimal, booleans true/false,
    lists and objects as compact JSON.  NULL when absent or JSON null."""
    if _sql(v):
        return _mk(_text_sql(_sql(v)))
    return F.when(~is_null_value(v), F.try_variant_get(v, "$", "string"))


def plain_text_of(v: Column) -> Column:
    """As ``text_of``, with numbers written with an exponent in plain decimal form: ``1e3`` is ``1000``."""
    exact = F.try_variant_get(v, "$", "decimal(38,9)").cast("string")
    return F.when(vtype(v) == "DOUBLE", F.coalesce(F.regexp_replace(exact, "[.]?0+$", ""), text_of(v))).otherwise(text_of(v))


def _truthy_sql(v: str) -> str:
    j = f"to_json({v})"
    falsy = ", ".join(_lit(x) for x in _FALSY_JSON)
    return f"coalesce(NOT ({j} IN ({falsy}) OR {j} RLIKE {_lit(_ZERO_RE)}), false)"


def truthy(v: Column) -> Column:
    """Python-style truth of a JSON value: absent, null, '', 0, false, [] and {} are false."""
    if _sql(v):
        return _mk(_truthy_sql(_sql(v)))
    j = F.to_json(v)
    return F.coalesce(~(j.isin(*_FALSY_JSON) | j.rlike(_ZERO_RE)), F.lit(False))


def first_truthy(*values: Column) -> Column:
    """``a or b or ...`` over variants: the first truthy one, else NULL."""
    if all(_sql(v) for v in values):
        return _mk("coalesce(" + ", ".join(f"CASE WHEN {_truthy_sql(_sql(v))} THEN {_sql(v)} END"
                                            for v in values) + ")")
    return F.coalesce(*[F.when(truthy(v), v) for v in values])


def text_field(obj: Column | str, key: str, default: str | None = "") -> Column:
    """Text of a field; ``default`` when the key is absent or null."""
    t = text_of(field(obj, key))
    if _sql(t):
        return t if default is None else _mk(f"coalesce({_sql(t)}, {_lit(default)})")
    return t if default is None else F.coalesce(t, F.lit(default))


def _int_sql(v: str) -> str:
    num = f"try_cast(trim(try_variant_get({v}, '$', 'string')) AS DECIMAL(38,9))"
    return f"CASE WHEN {num} = floor({num}) THEN try_cast({num} AS BIGINT) END"


def text_or(obj: Column | str, keys: list[str], default: str | None) -> Column:
    """``p[k1] or p[k2] or ... or default`` as text."""
    fields = [field(obj, k) for k in keys]
    tail = "CAST(NULL AS STRING)" if default is None else _lit(default)
    if all(_sql(f) for f in fields):
        picks = [f"CASE WHEN {_truthy_sql(_sql(f))} THEN {_text_sql(_sql(f))} END" for f in fields]
        return _mk("coalesce(" + ", ".join(picks + [tail]) + ")")
    return F.coalesce(*[F.when(truthy(f), text_of(f)) for f in fields], F.lit(default).cast("string"))


def int_of(v: Column) -> Column:
    """Integer reading of a value: integers, whole floats and numeric strings
    (such as ``"4"`` or ``"4.0"``); anything else gives NULL."""
    if _sql(v):
        return _mk(_int_sql(_sql(v)))
    num = F.trim(F.try_variant_get(v, "$", "string")).try_cast("decimal(38,9)")
    return F.when(num == F.floor(num), num.try_cast("bigint"))


def int_or(obj: Column | str, keys: list[str], default: int | None) -> Column:
    """``p[k1] or p[k2] or ... or default`` read as an integer."""
    fields = [field(obj, k) for k in keys]
    tail = "CAST(NULL AS BIGINT)" if default is None else f"CAST({int(default)} AS BIGINT)"
    if all(_sql(f) for f in fields):
        picks = [f"CASE WHEN {_truthy_sql(_sql(f))} THEN {_int_sql(_sql(f))} END" for f in fields]
        return _mk("coalesce(" + ", ".join(picks + [tail]) + ")")
    return F.coalesce(*[F.when(truthy(f), int_of(f)) for f in fields], F.lit(default).cast("bigint"))


def double_of(v: Column) -> Column:
    if _sql(v):
        s = _sql(v)
        return _mk(f"CASE WHEN NOT coalesce(startswith(to_json({s}), 't') OR startswith(to_json({s}), 'f'), false) "
                   f"THEN try_cast(trim(try_variant_get({s}, '$', 'string')) AS DOUBLE) END")
    j = F.to_json(v)
    return F.when(~F.coalesce(j.startswith("t") | j.startswith("f"), F.lit(False)),
                  F.trim(F.try_variant_get(v, "$", "string")).try_cast("double"))


_TRUE_WORDS = ["true", "1", "yes", "on", "y", "t"]
_FALSE_WORDS = ["false", "0", "no", "off", "n", "f"]


def bool_of(v: Column, default: bool | None = None) -> Column:
    """Boolean reading: JSON booleans, 0/1 and the usual words; else ``default``."""
    if _sql(v):
        s = f"lower(trim(try_variant_get({_sql(v)}, '$', 'string')))"
        b = (f"CASE WHEN {s} IN ({', '.join(_lit(w) for w in _TRUE_WORDS)}) THEN true "
             f"WHEN {s} IN ({', '.join(_lit(w) for w in _FALSE_WORDS)}) THEN false END")
        return _mk(b if default is None else f"coalesce({b}, {'true' if default else 'false'})")
    s = F.lower(F.trim(F.try_variant_get(v, "$", "string")))
    b = F.when(s.isin(*_TRUE_WORDS), F.lit(True)).when(s.isin(*_FALSE_WORDS), F.lit(False))
    return b if default is None else F.coalesce(b, F.lit(default))


def string_list(v: Column) -> Column:
    """A JSON list as ``array<string>`` (elements as text); NULL when not a list."""
    if _sql(v):
        return _mk(f"CASE WHEN startswith(schema_of_variant({_sql(v)}), 'ARRAY') "
                   f"THEN try_variant_get({_sql(v)}, '$', 'array<string>') END")
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
