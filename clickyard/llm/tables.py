"""Documents as a table, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.llm.textcodes import text_slices
from clickyard.session import new_work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


class Workspace:
    """Tables that one run of a job writes to and reads again, which also cuts their lineage."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.written = spark, new_work_dir(spark, name), 0

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark a table of fixed-width columns for broadcast if it has at most ``most_rows`` rows.

    Above that the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def map_texts(df: DataFrame, text: str, keep: list[str], added: str,
              make: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """The columns ``keep`` of each row and those of the schema ``added``, made from its text.

    ``make`` runs once per task and returns a function from a list of texts
    (null: empty) to one list or array per added column.  Kept columns that
    have the name of an added one are left out.
    """
    fields = T.StructType.fromDDL(added)
    keep = [c for c in keep if c not in fields.names]
    kept = df.select(*keep).schema
    schema = T.StructType([*kept.fields, *fields.fields])

    def run(batches):
        work = make()
        for batch in batches:
            for a, b, texts in text_slices(batch.column(len(keep))):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts)]
                own = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*own, *made], names=schema.names)

    return df.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)
