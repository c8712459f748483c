"""Jobs against their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from meterflow.plans import jobs
from meterflow.plans.reference_sql import QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, QUERIES[name])
