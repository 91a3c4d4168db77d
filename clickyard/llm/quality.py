"""A quality score for documents: a few weighted rules over simple statistics.

Small trees learn where good and bad documents differ.  Every path from a
root is a rule, a conjunction of limits on statistics.  A logistic regression
with an L1 penalty gives most rules no weight; the rest become one Spark
expression, which scores any number of documents without Python.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 20_000  # labelled documents that the rules are learnt from
PENALTY = 0.001

#: Statistics of a text {t} and its words {w}, as SQL.
STATISTICS = {
    "characters": "ln(1 + length({t}))",
    "word_length": "length({t}) / size({w})",
    "capitals": "regexp_count({t}, '\\\\p{{Lu}}{{2,}}+') / size({w})",
    "signs": "regexp_count({t}, '[#$%&*<=>@^_|~]++') / size({w})",
    "exclamations": "regexp_count({t}, '[!?]++') / size({w})",
    "different_words": "size(array_distinct({w})) / size({w})",
    "line_ends": "regexp_count({t}, '\\n') / size({w})",
}


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add ``name``: a struct of the text's statistics.  A null text counts as empty."""
    docs = docs.withColumn("__t", F.coalesce(text, F.lit(""))).withColumn("__w", F.split("__t", " "))
    made = ", ".join(f"'{k}', cast({v.format(t='__t', w='__w')} AS double)" for k, v in STATISTICS.items())
    # One row in, one row out: later expressions over the statistics can't make Spark compute them again.
    kept = [c for c in docs.columns if c not in ("__t", "__w", name)]
    return docs.select(*kept, F.expr(f"inline(array(named_struct('{name}', named_struct({made}))))"))


def tree_rules(description: str) -> set[tuple[tuple[int, bool, float], ...]]:
    """The paths of trees in Spark's printed form: conditions (statistic, at most or more, limit)."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3] == "<=", float(m[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
        elif "Tree" in line:
            path = []
    return rules


def rule_column(rule: tuple[tuple[int, bool, float], ...], name: str = "statistics") -> Column:
    names = list(STATISTICS)
    limits = [F.col(f"{name}.{names[i]}") <= x if most else F.col(f"{name}.{names[i]}") > x for i, most, x in rule]
    return reduce(lambda a, b: a & b, limits).cast("double")


def learn(docs: DataFrame, labels: DataFrame, id_: str = "doc_id", text: str = "text", label: str = "quality",
          most: int = MOST_LABELLED) -> Column:
    """Learn from labelled documents; the result scores rows that have ``statistics``, 0 to 1.

    At most ``most`` labels are used, chosen by a hash of their ids.  Labels of
    documents that are missing, and null labels, are ignored.  If fewer than two
    classes are left, every score is the only class, or 1 without any label.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(id_, F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_), id_).limit(most))
    rows = with_statistics(docs.select(id_, text).join(F.broadcast(chosen), id_), text).select("label", "statistics.*").persist()
    try:
        classes = [r.label for r in rows.select("label").distinct().limit(3).collect()]
        if len(classes) < 2:
            return F.lit(classes[0] if classes else 1.0)
        data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=12, maxDepth=3, featureSubsetStrategy="0.5", seed=5).fit(data)
        rules = sorted(tree_rules(forest.toDebugString))
        data = rows.select("label", F.struct(*STATISTICS).alias("statistics"))
        data = data.select("label", array_to_vector(F.array(*[rule_column(r) for r in rules])).alias("features")).persist()
        weights = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(data)
        data.unpersist()
    finally:
        rows.unpersist()
    terms = [F.lit(float(w)) * rule_column(r) for r, w in zip(rules, weights.coefficients, strict=True) if w]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(weights.intercept)))))
