"""Every report with reference SQL returns the same rows and columns as DuckDB over the same files."""

import os

import pytest
import support

from faregrid import jobs
from faregrid.plans.sql import reference_names, reference_sql

FOLDERS = ["sf0.001"] + (["odd"] if support.odd_dir() else [])


def _folder(name: str) -> str:
    return support.odd_dir() if name == "odd" else os.path.join(support.data_dir(), name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, folder):
    src = _folder(folder)
    df = getattr(jobs, name)(spark, src)
    cols, expected = support.duck_rows(src, reference_sql(name))
    assert list(df.columns) == cols
    assert support.diff([tuple(r) for r in df.collect()], expected) == []
