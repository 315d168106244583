"""Tests that warehouse jobs minimize shuffle and intermediate storage. The sales and bad records are synthetic."""

from datetime import date

from tests.builders import detail, header, create_sales_data
from tests.comparison import assert_same_rows
from tillhouse.operators import repeats
from tillhouse.plans import fact
from tillhouse.sources import feeds
from tillhouse.streaming import queries as streaming


def record_calls(monkeypatch, module, function_name: str) -> list[tuple]:
    """Spy on a function and return a list that records each call as (*positional_args, result)."""
    calls = []
    original = getattr(module, function_name)

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((*args, result))
        return result

    monkeypatch.setattr(module, function_name, spy)
    return calls


def test_duplicate_detection_shuffles_five_byte_hash_per_row(spark, monkeypatch):
    shuffle_calls = record_calls(monkeypatch, repeats, "spread")
    assert repeats.deduplicate_rows(spark.range(500)).count() == 500
    hashes = {value for (value,) in shuffle_calls[0][0].collect()}
    assert len(hashes) == 500 and all(0 <= value < 1 << 40 for value in hashes)


def test_no_row_is_lost_when_most_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_HASH_BITS", 8)
    monkeypatch.setattr(repeats, "_MANY_ROWS", 0)
    df = spark.range(500).union(spark.range(450, 500))
    assert_same_rows(repeats.deduplicate_rows(df), spark.range(500))
    assert_same_rows(repeats.find_new_rows(df, spark.range(100)), spark.range(100, 500))


def test_materialized_india_join_uses_zstd_compression(spark, tmp_path, monkeypatch):
    sales = create_sales_data(
        spark,
        tmp_path,
        {feeds.INDIA_ORDERS: [header()], feeds.INDIA_ORDER_DETAILS: [detail()]},
    )
    write_calls = record_calls(monkeypatch, fact, "written")
    assert fact.global_sales_order(sales.raw_orders(), stored=True).count() == 1
    assert {
        path.split(".")[-2]
        for _, written_df in write_calls
        for path in written_df.inputFiles()
    } == {"zstd"}


def test_large_batch_filter_is_built_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MANY_ROWS", 0)
    filter_calls = record_calls(monkeypatch, repeats, "_repeat_filter")
    assert_same_rows(
        repeats.find_new_rows(spark.range(4950, 5050), spark.range(5000)),
        spark.range(5000, 5050),
    )
    ((hashes_df, _),) = filter_calls
    assert hashes_df.count() < 300
    assert "Exchange" not in hashes_df._jdf.queryExecution().executedPlan().toString()


def test_table_sized_batch_does_not_build_filter_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MANY_ROWS", 0)
    filter_calls = record_calls(monkeypatch, repeats, "key_filter")
    assert_same_rows(
        repeats.find_new_rows(spark.range(490, 1000), spark.range(500)),
        spark.range(500, 1000),
    )
    assert [df.count() for df, *_ in filter_calls] == [10]


def test_monthly_stream_deduplicates_static_lines_by_hash(spark, tmp_path, monkeypatch):
    tables = {
        feeds.INDIA_ORDERS: [header()] * 2,
        feeds.INDIA_ORDER_DETAILS: [detail(), detail(), detail(amount="7")],
    }
    shuffle_calls = record_calls(monkeypatch, repeats, "spread")
    trend_df = streaming.stream_monthly_sales_trend(
        spark, create_sales_data(spark, tmp_path, tables).location
    )
    assert_same_rows(trend_df, [(2023, 5, "INDIA", 107, 2, 20)])
    assert [len(df.columns) for df, *_ in shuffle_calls] == [1]
