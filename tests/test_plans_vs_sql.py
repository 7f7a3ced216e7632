"""Every job that has a ``*_SQL`` statement returns the same rows as that statement.

Each job runs over the sf0.01 tables and over the small tables with nulls, repeated rows
and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import vellum.plans
from tests.compare import assert_same, duckdb_over

FOLDERS = ("sf0.01", "odd")


def _cases():
    out = []
    for mod in pkgutil.iter_modules(vellum.plans.__path__):
        module = importlib.import_module(f"vellum.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    for folder in FOLDERS:
                        out.append(pytest.param(module, name, folder, id=f"{name}-{folder}"))
    return out


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {folder: duckdb_over(os.path.join(data_dir, folder)) for folder in FOLDERS}


@pytest.mark.parametrize("module,name,folder", _cases())
def test_job_matches_sql(spark, data_dir, ducks, module, name, folder):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, os.path.join(data_dir, folder)), ducks[folder], sql)
