"""Request-form validation against the rule set of each request type.

The rules are data (``infraflow.functions.formspecs``).  For each form the
rule list of its type is looked up from a literal map and checked field by
field with array functions, all inside one projection: no join, no shuffle.
Every failing field is reported; valid forms get their defaults filled and
unknown keys dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infraflow.functions import payload as P
from infraflow.functions.catalog import REQUEST_TYPES
from infraflow.functions.formspecs import fields_of

RULE_TYPE = ("array<struct<name:string,kind:string,required:boolean,default:string,pattern:string,"
             "lo:double,hi:double,enum:array<string>,min_len:int,max_len:int>>")


def _rule_row(f: tuple) -> dict:
    name, kind, required, default, rule = f
    pattern = rule.get("pattern")
    if pattern and pattern.endswith("$"):
        pattern = pattern[:-1] + r"\z"
    return {"name": name, "kind": kind, "required": required, "default": default, "pattern": pattern,
            "lo": None if rule.get("min") is None else float(rule["min"]),
            "hi": None if rule.get("max") is None else float(rule["max"]),
            "enum": rule.get("enum"), "min_len": rule.get("min_len"), "max_len": rule.get("max_len")}


def rules_table(spark) -> DataFrame:
    """(request_type, rules) rows: one per type.  Its size is fixed by the rule set, so it is broadcast."""
    rows = [(t, [_rule_row(f) for f in fields_of(t)]) for t in REQUEST_TYPES]
    return spark.createDataFrame(rows, f"_rtype string, _rules {RULE_TYPE}")


def _check(v: Column, r: Column) -> Column:
    """The failure reason of one field value under one rule, or NULL when it passes."""
    j = F.to_json(v)
    s = F.try_variant_get(v, "$", "string")
    is_str = j.startswith('"')
    num = P.int_of(v)
    dbl = F.when(~(j.startswith('"t') | j.startswith('"f') | j.startswith("t") | j.startswith("f")),
                 F.trim(s).try_cast("double"))
    number = F.when(r["kind"] == "int", num.cast("double")).otherwise(dbl)
    strings = F.try_variant_get(v, "$", "array<variant>")
    all_str = F.forall(strings, lambda e: F.to_json(e).startswith('"'))
    n = F.size(strings)
    return (
        F.when(v.isNull(), F.when(r["required"], F.lit("missing")))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(r["kind"] == "str", F.when(~is_str, "not_a_string")
              .when(r["pattern"].isNotNull() & ~F.regexp_like(s, r["pattern"]), "pattern")
              .when(r["enum"].isNotNull() & ~F.array_contains(r["enum"], s), "not_allowed"))
        .when(r["kind"].isin("int", "float"), F.when(number.isNull(), "not_a_number")
              .when(r["lo"].isNotNull() & (number < r["lo"]), "too_small")
              .when(r["hi"].isNotNull() & (number > r["hi"]), "too_large"))
        .when(r["kind"] == "bool", F.when(P.bool_of(v).isNull(), "not_a_boolean"))
        .when(r["kind"] == "list", F.when(~j.startswith("[") | ~F.coalesce(all_str, F.lit(False)), "not_a_list")
              .when(r["min_len"].isNotNull() & (n < r["min_len"]), "too_short")
              .when(r["max_len"].isNotNull() & (n > r["max_len"]), "too_long"))
        .when(r["kind"] == "map", F.when(~j.startswith("{"), "not_an_object")))


def _normalized(v: Column, r: Column) -> Column:
    """The field as JSON text after coercion, or its default when absent."""
    return F.when(v.isNull(), r["default"]).otherwise(
        F.when(r["kind"] == "int", P.int_of(v).cast("string"))
        .when(r["kind"] == "float", F.trim(F.try_variant_get(v, "$", "string")).try_cast("double").cast("string"))
        .when(r["kind"] == "bool", F.when(P.bool_of(v), "true").otherwise("false"))
        .otherwise(F.to_json(v)))


def validate_forms(forms: DataFrame, payload_col: str = "payload", type_col: str = "request_type",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``valid``, ``errors`` (``field: reason`` strings, or one ``unknown_type``/``invalid_json``)
    and ``form`` (normalized JSON) to each form.

    ``extra`` fills fields before validation (the assigned ticket key, the
    caller's email when the form has none).
    """
    m = F.try_variant_get(P.parse_object(payload_col), "$", "map<string,variant>")
    df = forms.withColumn("_m", m)
    for name, value in (extra or {}).items():
        as_variant = F.try_variant_get(F.try_parse_json(F.to_json(F.array(value))), "$[0]", "variant")
        df = df.withColumn("_m", F.when(F.col("_m").isNotNull(), F.map_concat(
            F.col("_m"), F.create_map(F.lit(name), as_variant))))
    df = df.join(F.broadcast(rules_table(forms.sparkSession)), F.col(type_col) == F.col("_rtype"), "left") \
        .drop("_rtype")
    checked = F.transform("_rules", lambda r: F.struct(
        r["name"].alias("name"), _check(F.element_at(F.col("_m"), r["name"]), r).alias("reason"),
        _normalized(F.element_at(F.col("_m"), r["name"]), r).alias("json")))
    df = df.withColumn("_checked", F.when(F.col("_m").isNotNull(), checked))
    errors = (F.when(F.col("_rules").isNull(), F.array(F.lit("unknown_type")))
              .when(F.col("_m").isNull(), F.array(F.lit("invalid_json")))
              .otherwise(F.transform(F.filter("_checked", lambda c: c["reason"].isNotNull()),
                                     lambda c: F.concat(c["name"], F.lit(": "), c["reason"]))))
    form = F.concat(F.lit("{"), F.array_join(F.transform(
        F.filter("_checked", lambda c: c["json"].isNotNull()),
        lambda c: F.concat(F.lit('"'), c["name"], F.lit('":'), c["json"])), ","), F.lit("}"))
    return (df.withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0)
            .withColumn("form", F.when(F.col("valid"), form))
            .drop("_m", "_rules", "_checked"))
