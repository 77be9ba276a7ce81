from decimal import Decimal

import pytest
from martwright.dashboard.availability import is_consistent
from martwright.dashboard.panels import Dashboard
from martwright.models.marts import STATUS_MART, MartBuild
from martwright.models.staging import stage
from martwright.sources.warehouse import MissingTableError, Warehouse
from tests.support import shop


@pytest.fixture(scope="module")
def dashboard(spark):
    warehouse = Warehouse(spark)
    MartBuild(stage(shop(spark)), warehouse.analytics).publish()
    return Dashboard(warehouse)


def test_cancelled_orders_count_as_orders_but_not_as_revenue(dashboard):
    assert tuple(dashboard.totals().first()) == (Decimal("890.49"), 5, 3, "890.49 €")


def test_panel_tables_are_sorted_and_use_display_headers(dashboard):
    statuses = dashboard.statuses().table()
    categories = dashboard.categories().table()
    assert statuses.columns == ["Statut", "Commandes", "CA (€)"]
    assert [row.Statut for row in statuses.collect()] == [
        "delivered",
        "cancelled",
        "pending",
        "shipped",
    ]
    assert categories.first().asDict() == {
        "Catégorie": "Vêtements",
        "Unités vendues": 8,
        "CA (€)": 800.5,
    }


def test_top_customers_panel_returns_table_and_series(dashboard):
    panel = dashboard.customers(top=2)
    assert panel.table().columns == ["Client", "Pays", "Commandes", "CA (€)"]
    assert sorted(panel.series().collect()) == [
        (1, "Claire Leroy", 430.5),
        (2, "Alice Martin", 370),
    ]


def test_missing_marts_error_lists_required_jobs(warehouse):
    with pytest.raises(MissingTableError, match="martwright ingest.*martwright build"):
        Dashboard(warehouse)


def test_consistency_check_detects_marts_from_different_builds(spark, warehouse):
    MartBuild(stage(shop(spark)), warehouse.analytics).publish()
    MartBuild(stage(shop(spark)), warehouse.analytics, [STATUS_MART]).publish()
    assert not is_consistent(Dashboard(warehouse))
