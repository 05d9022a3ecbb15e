"""Every job that has a reference SQL statement gives the same rows as DuckDB
running that statement over the same Parquet tables.

A job ``foo`` in ``parcelworks.plans.<module>`` is paired with the constant
``FOO_SQL`` in the same module. The checks run on the smallest scale and on the
``odd`` table set, which holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import parcelworks.plans as plans_pkg
from tests.oracle import compare


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"parcelworks.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    ok, msg = compare(job(spark, tables), sql, tables)
    assert ok, msg
