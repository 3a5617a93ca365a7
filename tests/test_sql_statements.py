"""Every report with a plain-SQL statement gives the same rows in Spark and DuckDB."""

import os

import pytest

from tallyspark import jobs
from tallyspark.plans.sql_statements import sql_statement, statement_names
from tests.compare import assert_same_rows

NAMES = statement_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(jobs, name)(spark, root), sql_statement(name), root)


def test_every_statement_has_a_job():
    assert NAMES and all(hasattr(jobs, n) for n in NAMES)
