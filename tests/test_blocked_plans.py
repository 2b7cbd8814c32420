"""Jobs built on blocked scans give the same rows with tiny blocks as with one block.

Tiny blocks put almost every block edge inside a user's history, so the
carried prefixes and ghost rows are exercised on real data.
"""

import importlib
import inspect
import os
import pkgutil

import pytest

import rivulet.plans
from tests.oracle import assert_same

SMALL = {"block_size": 3, "block_ms": 20_000}


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(rivulet.plans.__path__):
        module = importlib.import_module(f"rivulet.plans.{mod.name}")
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            fn = getattr(module, attr[: -len("_SQL")].lower(), None)
            if not callable(fn):
                continue
            params = inspect.signature(fn).parameters
            kwargs = {k: v for k, v in SMALL.items() if k in params}
            if kwargs:
                out.append(pytest.param(fn, kwargs, getattr(module, attr), id=fn.__name__))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,kwargs,sql", _pairs())
def test_tiny_blocks_match_sql_statement(spark, data_dir, scale, job, kwargs, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder, **kwargs), folder, sql)
