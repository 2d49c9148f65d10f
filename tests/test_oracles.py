"""Spark queries against independent DuckDB SQL over the same raw tables."""

import pytest

from keepwise.operators.oracle_sql import all_oracle_sql
from keepwise.plans import catalog
from tests.conftest import data_dir
from tests.helpers import RAW_TABLES, assert_rows_equal, duckdb_rows

ORACLES = all_oracle_sql()
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, name, scale):
    folder = data_dir(scale)
    cols, expected = duckdb_rows(folder, ORACLES[name], RAW_TABLES)
    df = getattr(catalog, name)(spark, folder)
    got = [r.asDict() for r in df.collect()]
    assert set(cols) <= set(df.columns), (cols, df.columns)
    assert_rows_equal(got, expected, cols)
