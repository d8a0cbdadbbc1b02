"""Every query that has a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from palate.plans import catalog, oracle
from tests.compare import assert_same
from tests.conftest import data

STATEMENTS = oracle.statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, folder):
    root = data(folder)
    result = getattr(catalog, name)(spark, root)
    assert_same(result, root, STATEMENTS[name])
