"""Results do not depend on the session time zone (timestamps are zone-free)."""

import os

import pytest

from marketlane.plans import catalog, lifecycle, reports


@pytest.mark.parametrize(
    "job",
    [catalog.order_history, lifecycle.delivery_lead_times, reports.unpaid_order_aging],
)
def test_same_rows_in_any_session_zone(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.01")
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(sorted(map(repr, job(spark, root).collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
