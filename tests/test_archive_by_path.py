"""The archive laid out by path: equal to the path index, and read from few files."""

import pytest
from compare import assert_same, duck
from conftest import data_dir

from clickyard.operators import archive as A
from clickyard.plans import archive as P
from clickyard.sources.tables import ClickTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_equals_reference(spark, scale):
    assert_same(P.path_archive_fetch(spark, data_dir(scale)), duck(data_dir(scale)), P.PATH_ARCHIVE_FETCH_SQL)


def test_a_rare_path_opens_few_files(spark, scratch):
    records = A.archive_from_log(ClickTables(spark, data_dir("odd")).messages()).persist()
    A.write_by_path(records, f"{scratch}/by_path")
    files = len(spark.read.parquet(f"{scratch}/by_path").inputFiles())
    paths = A.path_index(records).filter("path IS NOT NULL").groupBy("path").count().orderBy("count", "path").limit(3).collect()
    for row in paths:
        found = A.fetch_by_path(spark, f"{scratch}/by_path", row["path"])
        assert len(found.collect()) == row["count"]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 1 <= scan.metrics().apply("numFiles").value() <= 4 < files / 10
