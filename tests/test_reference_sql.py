"""Every query that ships a plain-SQL statement returns exactly that statement's rows.

The statement runs in DuckDB over the same Parquet tables; rows are compared as multisets by
column name, at a small scale and on the table copy with NULLs, repeated rows and repeated keys.
"""

import importlib
import pkgutil

import pytest

import pricebook.plans
from comparing import assert_matches_sql, duck_for
from pricebook.plans import reference_sql, reference_sql_names


def _job(name):
    for info in pkgutil.iter_modules(pricebook.plans.__path__):
        module = importlib.import_module(f"pricebook.plans.{info.name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise LookupError(name)


def test_every_statement_has_a_job():
    for name in reference_sql_names():
        assert callable(_job(name))


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_statement(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(_job(name)(spark, root), duck_for(root), reference_sql(name))
