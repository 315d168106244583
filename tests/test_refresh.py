"""Tests for the refresh pipeline from source files to marts, and the warehouse state after a failure."""

import pytest
from tillhouse.refresh import stages
from tillhouse.sources.warehouse import STAGING, Warehouse


def get_table_versions(warehouse: Warehouse, *layers: str) -> dict:
    return {
        (table.layer, table.name): table.version().number
        for table in warehouse.tables(*layers)
    }


def test_setup_creates_empty_staging_tables_once(warehouse):
    stages.setup(warehouse)
    stages.setup(warehouse)
    assert list(get_table_versions(warehouse).values()) == [1] * 5
    assert warehouse.table(STAGING, "usa_orders").read().isEmpty()
