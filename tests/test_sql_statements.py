"""Every job that has a DuckDB statement beside it returns the same rows as DuckDB.

A statement named ``NAME_SQL`` in a plans module states what job ``name`` in the
same module returns; both run over the same parquet tables.
"""

import importlib
import os
import pkgutil

import pytest

import rivulet.plans
from tests.oracle import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(rivulet.plans.__path__):
        module = importlib.import_module(f"rivulet.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_statement(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)
