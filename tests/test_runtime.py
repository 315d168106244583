"""Tests for the configuration that the library applies to a caller-provided SparkSession."""

import pytest

from tillhouse.plans.sales_data import SalesData
from tillhouse.runtime import FORCE_SKEW_JOIN
from tillhouse.sources.warehouse import Warehouse


@pytest.mark.parametrize("opened", [SalesData, Warehouse])
def test_skew_join_is_forced_unless_configured_by_caller(spark, tmp_path, opened):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN)
    opened(session, str(tmp_path))
    assert session.conf.get(FORCE_SKEW_JOIN) == "true"

    session.conf.set(FORCE_SKEW_JOIN, "false")
    opened(session, str(tmp_path))
    assert session.conf.get(FORCE_SKEW_JOIN) == "false"
