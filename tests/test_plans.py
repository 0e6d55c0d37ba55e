"""Every read-only job plans as joins on keys and JVM expressions: no cartesian product, no
nested-loop join and no Python evaluation in any physical plan."""

from __future__ import annotations

import inspect

import pytest

from matchlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
WRITES_OR_LOOPS = {"coplay_components", "win_probability_model", "champion_role_clusters", "inspect_store",
                   "stream_daily_match_counts", "stream_champion_win_rates", "export_facts_by_patch",
                   "validate_match_facts"}

READ_ONLY = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"] and name not in WRITES_OR_LOOPS)


def test_every_read_only_job_is_checked():
    assert len(READ_ONLY) >= 50


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pair_products_or_python(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PAIR_NODES), name
    assert not any(node in plan for node in PYTHON_NODES), name
