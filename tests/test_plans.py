"""Tests for physical plan properties that affect performance at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import detail, header, create_sales_data, uk_order
from tillhouse.catalog import QUERIES
from tillhouse.operators import spreading
from tillhouse.plans import marts
from tillhouse.plans.fact import FACT_TABLE
from tillhouse.plans.sales_data import open_sales
from tillhouse.runtime import get_shared_folder
from tillhouse.sources import feeds
from tillhouse.sources.warehouse import TRANSFORMED


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_inputs(settings):
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_fact_plan_shuffles_each_line_once_after_india_join(spark, odd_data):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        get_executed_plan(open_sales(spark, odd_data).fact()),
    )
    assert sorted(keys.count("#") for keys in exchanges) == [1, 1, 4, 12]


def test_report_prunes_unused_feeds_and_columns(spark, odd_data):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES["uk_price_elasticity"](spark, odd_data)),
    )
    assert read_schema == "stock_code:string,quantity:string,unit_price:string"


def test_india_filter_is_pushed_down_to_fact_table_scan(spark, warehouse, odd_data):
    fact_df = warehouse.store(
        TRANSFORMED, FACT_TABLE, open_sales(spark, odd_data).fact().limit(0)
    )
    assert "EqualTo(country,INDIA)" in get_executed_plan(
        marts.india_monthly_actuals(fact_df)
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_india_feeds_are_not_broadcast_regardless_of_file_size(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    sales = create_sales_data(
        spark,
        tmp_path,
        {feeds.INDIA_ORDERS: [header()], feeds.INDIA_ORDER_DETAILS: [detail()]},
    )
    assert "Broadcast" not in get_executed_plan(
        sales.lines().select("feed", "product_id").distinct()
    )
    assert "Broadcast" not in get_executed_plan(sales.fact())


@pytest.mark.parametrize(
    "name", ["category_year_cube", "sales_reconciliation", "attribute_conflict_audit"]
)
def test_aggregation_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(spreading, "_FILE_BYTES_PER_TASK", 4000)

    def get_partition_count(num_lines: int) -> int:
        sales = create_sales_data(
            spark,
            tmp_path / str(num_lines),
            {feeds.UK_ORDERS: map(uk_order, map(str, range(num_lines)))},
        )
        plan = get_executed_plan(QUERIES[name](spark, sales.location))
        return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)))

    assert get_partition_count(50_000) > 5 * get_partition_count(10)


def test_column_profile_does_not_sort_distinct_values(spark, tmp_path):
    sales = create_sales_data(spark, tmp_path, {feeds.UK_ORDERS: [uk_order()]})
    assert "Sort" not in get_executed_plan(
        QUERIES["feed_column_profile"](spark, sales.location)
    )
