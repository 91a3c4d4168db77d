"""Find secrets in versions of files, scanning every content once per version of a rule.

Contents are known by their SHA-256 digest.  A ledger, an append-only table,
holds for each digest the rules it was scanned with and what they found.  A run
scans only the pairs of content and rule version that the ledger lacks and joins
all findings back to every place the content stands.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.spans import with_matches
from clickyard.session import path_exists

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]+)"""
_VALUE = ASSIGN.replace("\\", "\\\\").replace("'", "\\'")

#: kind: (version, pattern, condition on the text, condition on the match).  Raise the version with every change.
RULES = {
    "assign": (1, ASSIGN, "{text} RLIKE '(?i)passw|secret|token|api_?key'", f"length(regexp_extract(s.hit, '{_VALUE}', 1)) >= 6"),
    "access": (1, "AKIA[A-Z0-9]++", "contains({text}, 'AKIA')", "length(s.hit) >= 20"),
    "hex": (1, "[0-9a-f]{24,}+", "true", "true"),
    "private_key": (1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", "contains({text}, '-----BEGIN')", "true"),
    "platform": (1, "(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{20,}+",
                 "{text} RLIKE 'gh[oprsu]_|github_pat_|glpat-|xox[abprs]-'", "true"),
    "signed_token": (1, r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", "contains({text}, 'eyJ')", "true"),
}
BASE = ("assign", "access", "hex")
LEDGER = ("blob string, rules array<string>, "
          "findings array<struct<start:bigint,rank:int,end:bigint,kind:string,rule:string>>")


def current_rules(rules: dict = RULES) -> dict[str, str]:
    """kind: the name of its rule's version."""
    return {kind: f"{kind}@{rule[0]}" for kind, rule in rules.items()}


def scan(blobs: DataFrame, rules: dict = RULES) -> DataFrame:
    """(blob, rules, findings) of contents (blob, text, todo), each scanned with the rule versions in ``todo``."""
    found = []
    for rank, (kind, (version, pattern, needs, valid)) in enumerate(rules.items()):
        wanted = f"array_contains(todo, '{kind}@{version}') AND {needs.format(text='text')}"
        blobs = with_matches(blobs, "text", f"__{kind}", pattern, wanted).withColumn(f"__{kind}", F.expr(
            f"""transform(filter(__{kind}, s -> {valid}), s -> named_struct('start', s.start, 'rank', {rank},
                'end', s.end, 'kind', '{kind}', 'rule', '{kind}@{version}'))"""))
        found.append(f"__{kind}")
    return blobs.select("blob", F.col("todo").alias("rules"), F.array_sort(F.concat(*found)).alias("findings"))


def find_secrets(files: DataFrame, ledger: str, text: str = "text", name: str = "secrets", rules: dict = RULES) -> DataFrame:
    """Scan what is new and add ``name``: an array of (start, rank, end, kind, rule), in the text's order.

    ``ledger`` is a folder of the caller's; it is made if it is missing, and a
    run that fails adds nothing to it.  Places are code points, end exclusive.
    A null text counts as empty; equal texts share one scan; a column that has
    the name of the new one is replaced.
    """
    spark = files.sparkSession
    files = files.drop(name).withColumn("__blob", F.sha2(F.coalesce(text, F.lit("")), 256))
    contents = (files.select(F.col("__blob").alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
                .dropDuplicates(["blob"]))
    todo = F.array(*[F.lit(r) for r in current_rules(rules).values()])
    if path_exists(spark, ledger):
        scanned = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
                   .groupBy("blob").agg(F.collect_set("rule").alias("done")))
        contents = (contents.join(scanned, "blob", "left")
                    .withColumn("todo", F.array_except(todo, F.coalesce("done", F.array().cast("array<string>"))))
                    .where("size(todo) > 0").drop("done"))
    else:
        contents = contents.withColumn("todo", todo)
    scan(contents, rules).write.mode("append").parquet(ledger)

    now = list(current_rules(rules).values())
    found = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("findings").alias("finding"))
             .where(F.col("finding.rule").isin(now)).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list("finding")).alias(name)))
    none = F.array().cast(found.schema[name].dataType)
    return (files.join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
            .withColumn(name, F.coalesce(name, none)).drop("__blob"))
