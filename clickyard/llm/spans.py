"""Where patterns match in a text, with built-in functions only.

Spark's functions return matches without their places.  Splitting a text at the
same pattern gives the gaps between them, and the lengths of gaps and matches
add up to the places, in code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEARBY = 48  # characters on each side of a match that count as its context
RUN = 256  # sums run within blocks of this many, then over blocks, so many matches stay cheap


def _running_total(steps: str) -> str:
    def total(values: str, item: str = "x") -> str:
        return (f"aggregate({values}, cast(array() AS array<bigint>), "
                f"(sums, {item}) -> array_append(sums, coalesce(try_element_at(sums, -1), 0L) + {item}))")

    blocks = f"transform(sequence(0, (size({steps}) - 1) div {RUN}), b -> slice({steps}, b * {RUN} + 1, {RUN}))"
    return f"""transform(array({blocks}), blocks -> transform(array({total(
        "transform(blocks, block -> aggregate(block, 0L, (a, y) -> a + y))")}), ends ->
        flatten(transform(blocks, (block, i) -> transform({total("block")}, z -> z + if(i = 0, 0L, ends[i - 1]))))))[0][0]"""


def with_matches(df: DataFrame, text: str, name: str, pattern: str, only_if: str = "true") -> DataFrame:
    """Add ``name``: the leftmost non-overlapping matches of a Java pattern, in order.

    Each is a struct of start and end (code points, end exclusive), hit, and
    near: the characters around it, lower-cased.  ``only_if`` is a cheap SQL
    condition that every text with a match fulfils.  A null text has no matches.
    """
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    df = df.withColumn("__hits", F.expr(f"CASE WHEN {only_if} THEN regexp_extract_all({text}, '{literal}', 0) END"))
    df = df.withColumn("__gaps", F.expr(f"CASE WHEN size(__hits) > 0 THEN split({text}, '{literal}', -1) END"))
    df = df.withColumn("__steps", F.expr(
        "transform(__hits, (h, i) -> cast(length(__gaps[i]) + if(i = 0, 0, length(__hits[i - 1])) AS bigint))"))
    df = df.withColumn("__starts", F.expr(f"CASE WHEN size(__hits) > 0 THEN {_running_total('__steps')} END"))
    spans = f"""CASE WHEN size(__hits) > 0 THEN transform(__hits, (h, i) -> named_struct(
        'start', __starts[i], 'end', __starts[i] + length(h), 'hit', h,
        'near', lower(concat(right(__gaps[i], {NEARBY}), ' ', left(__gaps[i + 1], {NEARBY}))))) ELSE array() END"""
    return df.withColumn(name, F.expr(spans)).drop("__hits", "__gaps", "__steps", "__starts")


def joined(spans: str, where: str = "true") -> str:
    """SQL: the spans as kind:start:end, comma-joined."""
    return f"array_join(transform(filter({spans}, s -> {where}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
