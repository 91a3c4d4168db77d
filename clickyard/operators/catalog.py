"""Clicks against the site's link catalog.

The catalog is a lookup table (one row per link); Spark broadcasts it while its
size in bytes allows.  Paths are compared exactly as decoded: case, white space,
trailing slashes and Unicode form all matter, except in :func:`path_variants`,
which maps spelling variants to a link through a normal form.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.operators.counts import link_counts


def _make_normal_form():
    """Build the normal-form function from standard-library pieces only.

    Built inside a function, it is shipped to Python workers by value, so
    executors need nothing of this package installed.
    """
    import re
    import unicodedata
    from urllib.parse import unquote

    slash_runs = re.compile(r"/{2,}")

    def normal_form(path):
        if path is None:
            return None
        s = path.strip()
        s = unquote(s, encoding="utf-8", errors="replace")
        s = unicodedata.normalize("NFC", s)
        s = s.lower()
        s = slash_runs.sub("/", s)
        if len(s) > 1 and s.endswith("/"):
            s = s[:-1]
        return s

    return normal_form


normal_form = _make_normal_form()
normal_form.__doc__ = """Normal form of a path for matching variants of one link.

Trim white space at both ends, decode ``%XX`` UTF-8 escapes, Unicode NFC,
lower-case, collapse runs of ``/``, and drop a trailing ``/`` unless the
result is ``/``.
"""


def normal_form_udf(col):
    """Vectorised :func:`normal_form` as a pandas UDF column; applied to distinct paths only."""
    one = _make_normal_form()

    def normalize(paths: pd.Series) -> pd.Series:
        return paths.map(one)

    return F.pandas_udf(normalize, T.StringType())(col)


def unknown_paths(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """path, clicks, first_ts for clicked paths that are not catalog links."""
    per_path = clicks.groupBy("path").agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"))
    links = catalog.select("path")
    return per_path.join(links, "path", "left_anti")


def path_variants(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """path, catalog_path, clicks for clicked paths that only match a link after normalising.

    Clicks are counted per path first; the Python normal form then runs once per
    distinct unknown path and once per link, never per click.
    """
    links = catalog.select("path")
    unknown = link_counts(clicks).join(links, "path", "left_anti")
    targets = (catalog.select(F.col("path").alias("catalog_path"))
               .withColumn("_norm", normal_form_udf("catalog_path"))
               .groupBy("_norm").agg(F.min("catalog_path").alias("catalog_path")))
    return (unknown.withColumn("_norm", normal_form_udf("path"))
            .join(targets, "_norm", "inner")
            .select("path", "catalog_path", "clicks"))


def hot_flag_mismatch(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """path, catalog_hot, clicks, disagreeing per catalog link with clicks on exactly that path."""
    links = catalog.select("path", F.col("hot").alias("catalog_hot"))
    # Counted first, so that a hot link meets the join as two rows.
    counts = clicks.groupBy("path", "hot").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(links, "path", "inner")
            .groupBy("path", "catalog_hot").agg(
                F.sum("_n").alias("clicks"),
                F.sum(F.when(F.col("hot") != F.col("catalog_hot"), F.col("_n")).otherwise(0)).alias("disagreeing")))


def dormant_links(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """path, hot, section of catalog links no valid click names exactly."""
    clicked = clicks.select("path").distinct()
    return catalog.select("path", "hot", "section").join(clicked, "path", "left_anti")
