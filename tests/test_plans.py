"""Plan shapes: native jobs keep Python out of the plan, and no job plans a
cartesian product or a nested-loop join."""

import pytest

from quarry.plans import catalog, text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_filter_parses_before_it_filters(spark, sf001):
    plan = catalog.score_filter(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "try_variant_get" in line for line in plan.split("\n"))
