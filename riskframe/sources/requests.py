"""Scoring requests: JSON bodies ``{"features": {column: value or null}}`` turned into typed rows.

Bodies are parsed with ``try_parse_json`` into Spark's VARIANT type, which tells apart text that is not JSON
(null), JSON that is not an object, an object without ``features``, and ``features`` that is not an object. The
parser stops after the first value, so a body counts as JSON only if it is also valid inside brackets. The same expressions serve batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import bind

REASONS = ("empty", "not_json", "no_features", "features_not_object")


# A JSON number, which numeric text must also be to count as a value.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parsed(body: str = "body") -> Column:
    """The body as a variant, or null unless it is exactly one JSON value."""
    text = F.col(body)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    one = bind(listed, lambda v: F.try_variant_get(v, "$[0]", "variant").isNotNull() & F.try_variant_get(v, "$[1]", "variant").isNull())
    return F.when(keyed.isNotNull() & one, F.try_parse_json(text))


def features_variant(body: str = "body") -> Column:
    return F.try_variant_get(parsed(body), "$.features", "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def invalid_reason(body: str = "body") -> Column:
    """Why a body cannot be read as a feature record (first that applies), or null for a valid body."""
    text = F.col(body)

    def reason(v: Column) -> Column:
        feats = F.try_variant_get(v, "$.features", "variant")
        return (F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("empty"))
                .when(v.isNull(), F.lit("not_json"))
                .when(~_is_object(v) | feats.isNull(), F.lit("no_features"))
                .when(~_is_object(feats), F.lit("features_not_object")))
    return bind(parsed(body), reason)


def feature_value(feats: Column, name: str) -> Column:
    """A feature as double, read as :func:`number_at` does."""
    return number_at(feats, f"$.{name}")


def number_at(v: Column, path: str = "$") -> Column:
    """The value at a path of a variant as double: JSON numbers and numeric text parse; other text, JSON null, an absent key and
    non-finite numbers give null."""
    def number(text: Column) -> Column:
        return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))
    # Booleans become the words true and false, which are no numbers.
    value = bind(F.try_variant_get(v, path, "string"), number)
    return bind(value, lambda x: F.when(F.abs(x) < float("inf"), x))


def typed_record(feats: Column, fields: list) -> list[Column]:
    """One column for each field of a table, in its type: text as sent, numbers as :func:`feature_value` reads them. A number
    that a whole-number column can't hold is null."""
    def one(field) -> Column:
        if field.dataType.typeName() == "string":
            value = F.try_variant_get(feats, f"$.{field.name}", "string")
        else:
            value = feature_value(feats, field.name)
            if field.dataType.typeName() != "double":
                value = F.when(value == F.floor(value), value).try_cast(field.dataType)
        return value.alias(field.name)
    return [one(f) for f in fields]


def conform(df: DataFrame, features: list[str], keep: list[str], body: str = "body") -> DataFrame:
    """``keep`` plus one double column per model feature, in the model's order; unknown keys are ignored."""
    feats = features_variant(body)
    staged = df.select(*keep, feats.alias("__features"))
    return staged.select(*keep, *[feature_value(F.col("__features"), f).alias(f) for f in features])
