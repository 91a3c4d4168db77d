"""Decoding click payloads with Spark's JSON variant functions.

A payload is a *valid click* when it is exactly one JSON text, that text is an
object, no object in it repeats a field name, ``path`` is a JSON string and
``hot`` a JSON boolean.  Other fields are ignored.  Spark's ``try_parse_json``
already rejects duplicate keys, truncated text and a leading byte-order mark,
but it stops after the first JSON value.  So the payload is parsed as
``[payload, hash of the payload]``: whatever it holds, it can't close the array
and add its own hash, and the hash comes second only after one JSON text.

Decoding runs in three projections so that every costly step happens once per
row and the generated code stays small:

1. ``_w``: the payload and its hash parsed as one array;
   ``_obj``: whether the text starts like an object.
2. ``_one``: the payload is one JSON text with unique keys; ``_pt``, ``_ht``,
   ``_it``: the variant type names of its ``path``, ``hot`` and ``isHot``.
3. the decoded fields, produced by a one-row generator (see :func:`decode_clicks`).

All steps are built-in SQL expressions: no Python runs in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a payload is not a valid click, in the order they are tested.
REJECT_REASONS = ("null_value", "unparsable", "not_object", "duplicate_key", "bad_path", "bad_hot")

# Strict JSON for the test that only payloads with repeated keys, or none, come to.
_STRICT = "map('allowSingleQuotes', 'false', 'allowUnquotedControlChars', 'false')"


def _object_sql(value: str) -> str:
    # First non-blank character (JSON blanks: space, tab, CR, LF) is '{'.
    return f"coalesce({value} RLIKE '^[ \\\\t\\\\r\\\\n]*\\\\{{', false)"


def with_hash(value: Column) -> Column:
    """The text ``[payload,hash]``."""
    return F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))


def is_one_document(wrapped: Column, value: Column) -> Column:
    """Whether the parsed ``[payload,hash]`` shows one JSON text with unique keys; never NULL."""
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(value), F.lit(False))


def parse_document(value: Column) -> Column:
    """VARIANT of the payload if it is one JSON text with unique keys, else NULL."""
    wrapped = F.try_parse_json(with_hash(value))
    return F.when(is_one_document(wrapped, value), F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object_text(value: Column) -> Column:
    """Whether the payload starts like a JSON object (after JSON blanks)."""
    return F.coalesce(value.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def _field_is(doc: Column, field: str, type_name: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))
    return F.coalesce(kind == F.lit(type_name), F.lit(False))


def object_path(value: Column, doc: Column) -> Column:
    """Decoded ``path`` when the payload is a unique-key object with a string path."""
    ok = doc.isNotNull() & is_object_text(value) & _field_is(doc, "path", "STRING")
    return F.when(ok, F.try_variant_get(doc, "$.path", "string"))


def resolved_hot(value: Column, doc: Column) -> Column:
    """Archive hot flag: ``isHot`` OR ``hot``, each counting only as boolean true.

    ``{"isHot":false,"hot":true}`` is hot; ``"hot":"true"``, ``"hot":1``, arrays,
    duplicate keys and unparsable text are not.  Never NULL.
    """
    def flag(field: str) -> Column:
        return F.coalesce(
            F.when(_field_is(doc, field, "BOOLEAN"), F.try_variant_get(doc, f"$.{field}", "boolean")),
            F.lit(False))
    return F.when(doc.isNotNull() & is_object_text(value), flag("isHot") | flag("hot")).otherwise(F.lit(False))


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(v)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


# The decoded fields, over the columns of steps 1 and 2.
_REASON_SQL = """CASE
  WHEN {v} IS NULL THEN 'null_value'
  WHEN NOT _one AND coalesce(size(from_json(_text, 'array<string>', {strict})) <> 2, true) THEN 'unparsable'
  WHEN NOT _obj THEN 'not_object'
  WHEN NOT _one THEN 'duplicate_key'
  WHEN coalesce(_pt <> 'STRING', true) THEN 'bad_path'
  WHEN coalesce(_ht <> 'BOOLEAN', true) THEN 'bad_hot'
END"""
_PATH_SQL = "CASE WHEN _one AND _obj AND _pt = 'STRING' THEN try_variant_get(_w, '$[0].path', 'string') END"
_HOT_SQL = "CASE WHEN _one AND _obj AND _ht = 'BOOLEAN' THEN try_variant_get(_w, '$[0].hot', 'boolean') END"
_IS_HOT_SQL = """_one AND _obj AND (
  coalesce(_it = 'BOOLEAN' AND try_variant_get(_w, '$[0].isHot', 'boolean'), false)
  OR coalesce(_ht = 'BOOLEAN' AND try_variant_get(_w, '$[0].hot', 'boolean'), false))"""


def _field_type_sql(field: str) -> str:
    return f"schema_of_variant(try_variant_get(_w, '$[0].{field}', 'variant'))"


def decode_clicks(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``, ``path``, ``hot``, ``isHot`` and ``valid`` decoded from the payload.

    The decoded fields come out of a one-row generator (``inline``): Catalyst
    does not push a filter on generated columns below the generator, so a later
    ``filter("valid")`` cannot copy the parse into the filter condition and
    evaluate it again.
    """
    v = f"`{value_col}`"
    keep = [F.col(f"`{c}`") for c in df.columns]
    step1 = df.select(*keep, with_hash(F.col(v)).alias("_text"), F.try_parse_json(with_hash(F.col(v))).alias("_w"),
                      F.expr(_object_sql(v)).alias("_obj"))
    step2 = step1.select(
        *keep, "_text", "_w", "_obj", is_one_document(F.col("_w"), F.col(v)).alias("_one"),
        F.expr(_field_type_sql("path")).alias("_pt"),
        F.expr(_field_type_sql("hot")).alias("_ht"),
        F.expr(_field_type_sql("isHot")).alias("_it"))
    fields = (f"inline(array(named_struct('reason', {_REASON_SQL.format(v=v, strict=_STRICT)}, 'path', {_PATH_SQL}, "
              f"'hot', {_HOT_SQL}, 'isHot', {_IS_HOT_SQL})))")
    return step2.select(*keep, F.expr(fields)).withColumn("valid", F.col("reason").isNull())

