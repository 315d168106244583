"""End-to-end tests for the warehouse CLI."""

from tests.builders import usa_change, write_file, write_source_folder, write_table
from tests.comparison import assert_same_rows
from tillhouse.catalog import QUERIES
from tillhouse.cli import main
from tillhouse.deliveries.loads import quarantine_table, typed_table
from tillhouse.sources.feeds import UK_ORDERS, UK_ORDERS_CSV, USA_ORDER_CHANGES


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_refresh_load_apply_changes_verify_and_publish(spark, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    change_log_dir = tmp_path / "inbox" / USA_ORDER_CHANGES.name
    assert (
        run("refresh", write_source_folder(tmp_path / "source"), warehouse, "--publish")
        == 0
    )

    late_orders_file = write_file(
        tmp_path / "late" / "orders.csv", "header\nIN-2,1-6-2023,Asha,,\n"
    )
    run("stage", warehouse, "india_orders_csv", late_orders_file)
    run("load-deliveries", warehouse)
    write_table(
        change_log_dir / "1.parquet", USA_ORDER_CHANGES, [usa_change(1, 2, sales="130")]
    )
    run("stage", warehouse, USA_ORDER_CHANGES.name, change_log_dir)
    run("apply-changes", warehouse)
    run("diff", warehouse, "sales_by_country", "--output", tmp_path / "diff")
    diff_df = spark.read.parquet(str(tmp_path / "diff")).select(
        "country", "total_sales_before", "total_sales_after"
    )
    assert_same_rows(diff_df, [("United States", 150, 180)])
    run("compact", warehouse)
    assert (
        f"{warehouse}/transformed/global_sales_order/write=" in capsys.readouterr().out
    )
    assert run("verify", warehouse) == 0
    # The check fails because the USA rows have no customer.
    assert run("check", warehouse) == 1

    run("publish", warehouse, "--snapshot", "sales")
    expected_totals = [("INDIA", 1242), ("United States", 180), ("Ireland", 18)]
    for mart in ("sales_by_country", "top_products_by_revenue"):
        assert_same_rows(
            spark.table(f"sales.{mart}").select("country", "total_sales"),
            expected_totals,
        )

    run("stream", warehouse, "usa_changes_upsert", tmp_path / "inbox")
    run(
        "sql",
        warehouse,
        "SELECT row_id, sales FROM raw_usa_line_state",
        "--output",
        tmp_path / "state",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "state")), [(2, 130)])
    capsys.readouterr()
    run("query", "geography_rollup", warehouse)
    assert "1440" in capsys.readouterr().out

    run("withdraw", warehouse, "--like", "%/late/orders.csv")
    run(
        "sql", warehouse, "SELECT sum(total_sales) FROM curated_top_products_by_revenue"
    )
    assert "1433" in capsys.readouterr().out
    table_names = (
        "staging.india_orders",
        "raw.india_orders",
        "transformed.global_sales_order",
        "curated.sales_by_country",
    )
    assert [spark.table(name).count() for name in table_names] == [2, 2, 4, 3]


def test_stream_csv_ingests_exported_files_incrementally(
    spark, samples, warehouse, tmp_path
):
    sample_dir = samples / "sf0.001"
    inbox = tmp_path / "source" / UK_ORDERS.path
    run("export", sample_dir, tmp_path / "source")
    run("stream-csv", warehouse.location, inbox)
    # The invalid UTF-8 byte is synthetic.
    write_file(
        inbox / "day [2]" / "late 100%.csv",
        b"header\r\nlate,S,,1,,1,,\r\nbad,caf\xe9,,1,,1,,\r\n",
    )
    write_file(inbox / "empty.csv", "")
    run("stream-csv", warehouse.location, inbox, "--files-per-batch", 1)

    loaded_df = (
        typed_table(warehouse, UK_ORDERS_CSV).rows().drop("file_name", "line_no")
    )
    late_row = ("late", "S", None, 1, None, 1, None, None)
    assert_same_rows(
        loaded_df,
        [*QUERIES["raw_uk_sales"](spark, str(sample_dir)).collect(), late_row],
    )
    assert_same_rows(
        quarantine_table(warehouse, UK_ORDERS_CSV).rows().select("line_no", "reason"),
        [(3, "encoding")],
    )


def test_failed_refresh_logs_failing_stage(spark, tmp_path, caplog):
    assert run("refresh", tmp_path / "missing", tmp_path / "warehouse") == 1
    assert "failed in stage load_raw" in caplog.text


def test_lists_every_query_with_description(capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    run("queries", "full_refresh")
    assert "scheduled job" in capsys.readouterr().out
