"""Trial runs of the streaming jobs.

Each function replays the tables at ``data_dir`` in several micro-batches into a scratch warehouse, and returns
the job's target table once the query terminates.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import jobs
from tillhouse.streaming.inputs import replay_as_streams
from tillhouse.streaming.sinks import StreamRunner


def _replay_job(
    spark: SparkSession, data_dir: str, job: jobs.StreamingJob
) -> DataFrame:
    sales = open_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job.start(
        replay_as_streams(sales, job.streams), sales, StreamRunner(warehouse)
    ).awaitTermination()
    return warehouse.table(job.layer, job.table).rows()


def stream_uk_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest UK files as they arrive, quarantine invalid records and return the raw table.

    Invalid records never fail the stream, so it can run unattended.
    """
    return _replay_job(spark, data_dir, jobs.UK_FILE_INGEST)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally from the order header and line streams of all regions.

    Each line becomes available within one micro-batch instead of after the next refresh.
    """
    return _replay_job(spark, data_dir, jobs.FACT_LOAD)


def stream_usa_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each changed USA line, upserted from the CDC stream.

    The stream contains duplicate and out-of-order events, so the last change to arrive is not always the latest.
    """
    return _replay_job(spark, data_dir, jobs.USA_CHANGES_UPSERT)


def stream_monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales mart, updated as USA and UK lines arrive.

    Dashboards can track the current month, and late lines still count toward their order month.
    """
    return _replay_job(spark, data_dir, jobs.MONTHLY_SALES_TREND)


def stream_india_target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return India's sales against each monthly target, and the date the target was reached.

    This shows which categories are behind target before the month ends.
    """
    return _replay_job(spark, data_dir, jobs.INDIA_TARGET_PROGRESS)


def stream_uk_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the UK feed's lines, invoices, sales and returns by hour and country.

    Only this feed includes the time of day, so spikes and stalls in sales show up here first.
    """
    return _replay_job(spark, data_dir, jobs.UK_HOURLY_SALES)


def stream_uk_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UK customers' purchase sessions, in which consecutive lines are at most 30 minutes apart.

    One visit often produces several invoices, so sessions measure visits better than invoices do.
    """
    return _replay_job(spark, data_dir, jobs.UK_CUSTOMER_SESSIONS)
