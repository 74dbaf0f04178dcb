"""Warehouse tables: typed creation, replacement on publish, and reading back."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fleetstar.schemas import ZONE_POINT_SCHEMA
from fleetstar.sources.files import export_csv, read_csv
from fleetstar.sources.tables import read_table
from fleetstar.sources.warehouse import Warehouse


def test_create_table_keeps_or_replaces(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), database="wh_create")
    empty = wh.create_table("zones", ZONE_POINT_SCHEMA)
    assert empty.count() == 0 and empty.schema == ZONE_POINT_SCHEMA
    wh.publish(read_table(spark, sf001, "long_lat"), "zones")
    assert wh.create_table("zones", ZONE_POINT_SCHEMA).count() > 0
    assert wh.create_table("zones", ZONE_POINT_SCHEMA, replace=True).count() == 0


def test_publish_replaces_previous_rows(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), database="wh_publish")
    zones = read_table(spark, sf001, "long_lat")
    wh.publish(zones, "zones")
    wh.publish(zones.where(F.col("LocationID") < 10), "zones")
    assert wh.read("zones").count() == zones.where(F.col("LocationID") < 10).count()


def test_csv_round_trip_keeps_nulls_and_blanks(spark, odd):
    trips = read_table(spark, odd, "green_record")
    target = tempfile.mkdtemp(prefix="csv-") + "/green"
    export_csv(trips, target)
    back = read_csv(spark, target, trips.schema)
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
    with open(next(p for p in __import__("glob").glob(target + "/part-*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",") == trips.columns


def test_reports_over_the_published_star_equal_the_source_reports(spark, odd):
    from fleetstar.operators import reports as R
    from fleetstar.plans import publish
    from fleetstar.plans import reports as P

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), database="wh_reports")
    publish.publish_tables(P.source_star(spark, odd), wh).collect()
    star = publish.read_star(wh)
    for side in ("pickup", "dropoff"):
        over = R.kpis(R.event_detail(star, side, "2023-01-01", "2023-01-10"))
        direct = P.pickup_kpis(spark, odd) if side == "pickup" else P.dropoff_kpis(spark, odd)
        assert sorted(map(tuple, over.collect())) == sorted(map(tuple, direct.collect()))
    weekly_over = sorted(map(tuple, P.weekly_kpis_over(star).collect()), key=str)
    assert weekly_over == sorted(map(tuple, P.weekly_kpis(spark, odd).collect()), key=str)


def test_dashboard_reads_only_what_was_published(spark, odd, sf001):
    from fleetstar.operators.reports import FIGURES
    from fleetstar.plans import publish
    from fleetstar.plans import reports as P

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), database="wh_dashboard")
    publish.publish_tables(P.source_star(spark, odd), wh).collect()
    page = tempfile.mkdtemp(prefix="page-")
    rows = {r.side: r for r in publish.warehouse_dashboard(spark, sf001, warehouse=wh, page_dir=page).collect()}
    for side, kpis in (("pickup", P.pickup_kpis), ("dropoff", P.dropoff_kpis)):
        assert [rows[side][f] for f in FIGURES] == list(kpis(spark, odd).first())
        shown = spark.read.parquet(f"{page}/{side}")
        assert shown.where("section = 'marker'").count() == rows[side].markers
        assert {r.section for r in shown.select("section").distinct().collect()} == {
            "kpi", "marker", "tip_vs_fare", "tax_by_fare", "series"
        }
