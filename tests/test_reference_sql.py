"""Each query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from gridmart import queries
from gridmart.reference_sql import available
from tests.conftest import assert_same_rows
from tests.oracle import duckdb_rows

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, name)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, cols)
