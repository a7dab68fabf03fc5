"""Every query with reference SQL returns the same rows as that SQL (run in DuckDB),
over the sf0.01 tables and over the small copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from cartwise.plans import jobs, jobs_sql
from tests.frames import duck, same_rows

FOLDERS = ("sf0.01", "odd")
_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(jobs_sql.ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables absent")
    want = _con(path).execute(jobs_sql.ORACLE_SQL[name]).df()
    got = getattr(jobs, name)(spark, path).toPandas()
    ok, why = same_rows(want, got)
    assert ok, f"{name} over {folder}: {why}"
