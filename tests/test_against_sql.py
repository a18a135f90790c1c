"""Every report against SQL stating the same result, on the shipped tables."""

import os

import pytest

from tests.cases import SQL_CASES
from tests.compare import compare


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_report_matches_sql(spark, sf001, name):
    fn, sql = SQL_CASES[name]
    assert compare(fn(spark, sf001), sql, sf001) is None


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_report_matches_sql_on_dirty_tables(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.exists(os.path.join(odd, "firewall_log.parquet")):
        odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "firewall_log.parquet")):
        pytest.skip("no dirty copy of the tables")
    fn, sql = SQL_CASES[name]
    assert compare(fn(spark, odd), sql, odd) is None
