"""Every query function runs over the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from gridmart import queries
from gridmart.plans.refresh import MartAuditError

NAMES = sorted(
    name for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
)


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_odd_tables(spark, odd_dir, name):
    fn = getattr(queries, name)
    if name == "mart_refresh":
        # The odd tables repeat keys on purpose, so the refresh must refuse to publish.
        with pytest.raises(MartAuditError):
            fn(spark, odd_dir)
        return
    df = fn(spark, odd_dir)
    df.collect()
    assert len(df.columns) == len(set(df.columns))
