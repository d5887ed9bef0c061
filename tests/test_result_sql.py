"""Each job that has a result SQL statement returns the same rows as DuckDB
computes with it from the raw tables."""

import pytest

from ratebook import jobs
from ratebook.plans import result_sql, result_sql_names
from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

# Jobs whose ids are dense but in no defined order: ids are checked apart.
UNORDERED_IDS = {"azure_storage_catalog_zipped"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_matches_result_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(tables), result_sql(name))
    ignore = ()
    if name in UNORDERED_IDS:
        ids = sorted(r[df.columns.index("price_id")] for r in got)
        assert ids == list(range(1, len(got) + 1))
        ignore = ("price_id",)
    assert_same_rows(got, want, df.columns, ignore=ignore)
