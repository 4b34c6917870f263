"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from orderloom.cli import PLANS
from orderloom.operators.totals import country_revenue, customer_spend
from orderloom.plans.inputs import read_clean, read_converted, open_seeded_warehouse
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def stored_dir(spark, sample_dir):
    return open_seeded_warehouse(
        spark, sample_dir, None, "orders_clean", "fx_rates"
    ).root


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_cleaning_shuffles_once_and_parses_each_value_once(spark, awkward_dir):
    plan = get_physical_plan(read_clean(spark, awkward_dir))
    assert len(get_shuffle_keys(plan)) == 1
    assert plan.count("RLIKE(unit_price") == plan.count("RLIKE(qty") == 1


@pytest.mark.parametrize(
    ("total", "key"), [(customer_spend, "customer_id"), (country_revenue, "country")]
)
def test_totals_prune_the_scan_and_shuffle_only_partial_sums(
    verbose_spark, stored_dir, total, key
):
    plan = get_physical_plan(total(read_converted(verbose_spark, stored_dir)))
    assert get_shuffle_keys(plan) == [key, "currency"]
    assert (
        "partial_sum" in plan
        and "BroadcastHashJoin" in plan
        and "EqualTo(status,completed)" in plan
    )
    assert not re.search(
        "product_name|customer_email|NestedLoop|Cartesian|Python", plan
    )


@pytest.mark.parametrize("name", ["top_products_by_country", "conversion_audit_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, stored_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(PLANS[name](spark, stored_dir)),
    )


@pytest.mark.parametrize(
    "name", ["top_customers", "price_outliers", "sample_raw_lines"]
)
def test_top_n_queries_avoid_global_sort(spark, awkward_dir, name):
    plan = get_physical_plan(PLANS[name](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_cube_does_not_shuffle_customers_per_grouping_set(spark, stored_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        get_physical_plan(PLANS["revenue_cube"](spark, stored_dir)),
    )
    assert not [
        keys for keys in shuffles if "rolled_up" in keys and "customer_id" in keys
    ]
