"""The jobs on the small copy of the tables with NULLs, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from shopstream.plans import jobs

from .conftest import tables_root
from .oracle import assert_same, sql_names, sql_text
from .test_oracle import ARGS


def odd_dir() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql_on_odd_tables(spark, name):
    folder = odd_dir()
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    df = getattr(jobs, name)(spark, folder, **ARGS.get(name, {}))
    assert_same(df, folder, sql_text(name))
