"""Every job equals its reference SQL on the smallest tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck
from tests.reference import reference_pairs

PAIRS = reference_pairs()
FOLDERS = ("sf0.001", "odd")


def test_every_job_module_has_reference_sql():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, connections, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    problem = diff(job(spark, tables), connections[folder], sql)
    assert problem is None, f"{name} on {folder}: {problem}"
