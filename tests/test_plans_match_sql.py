"""Check that every deterministic query matches its reference SQL."""

import importlib
import pkgutil

import pytest

from strata import plans
from tests.helpers import assert_same_result, load_feeds_into_duckdb


def discover_plans_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        plan_module = importlib.import_module(f"strata.plans.{name}")
        sql_module = importlib.import_module(f"strata.plans.{name}_sql")
        for constant, sql in vars(sql_module).items():
            if constant.isupper() and hasattr(plan_module, constant.lower()):
                yield pytest.param(
                    getattr(plan_module, constant.lower()), sql, id=constant.lower()
                )


@pytest.mark.parametrize(("plan", "sql"), list(discover_plans_with_sql()))
def test_plan_matches_sql(spark, data_dir, plan, sql):
    connection = load_feeds_into_duckdb(data_dir, result=plan(spark, data_dir))
    assert_same_result(connection, "FROM result", sql)
