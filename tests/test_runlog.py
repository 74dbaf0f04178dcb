"""The run log against the tables it describes."""

from __future__ import annotations

from fleetstar.plans import layers, publish
from fleetstar.plans.reload import reload_week
from fleetstar.plans.runlog import RunLog
from fleetstar.plans.star import CALENDAR, SILVER_TABLES, run_lake


def test_full_run_and_reload(spark, sf001, tmp_path):
    warehouse = publish.own_warehouse(spark)
    lines = publish.run_log(spark, sf001, str(tmp_path), warehouse).collect()
    by_key = {(r.layer, r.table_name, r.slice_start): r for r in lines}
    assert len(by_key) == len(lines) == 5 * 2 + 2 + 5 * 7 + 4 + 5 + 5
    assert {r.table_name for r in lines if r.layer == "silver"} == {f"silver_{t}" for t in SILVER_TABLES}
    lake = run_lake(spark, "", str(tmp_path))
    for (layer, name, start), line in by_key.items():
        table = name.removeprefix(f"{layer}_")
        stored = warehouse.read(table) if layer == "warehouse" else spark.read.parquet(lake.path(layer, table))
        columns = [c for c in stored.columns if c != "slice_start"]
        stored = stored if start is None else stored.where(f"slice_start = DATE '{start}'")
        assert (line.row_count, line.column_count, sorted(line.columns)) == (stored.count(), len(columns), sorted(columns))
    before = RunLog(lake).read().collect()
    reload_week(spark, sf001, "2023-01-08", str(tmp_path))
    after = RunLog(lake).read()
    assert after.where("run = '{}'".format(before[0].run)).count() == len(before)
    reloaded = {(r.layer, r.table_name): r for r in after.collect() if r.run != before[0].run}
    assert {str(r.slice_start) for r in reloaded.values()} == {"2023-01-08"} and len(reloaded) == 2 + 7 + 5
    week = by_key["bronze", "bronze_yellow_record", CALENDAR.starts()[1]]
    assert reloaded["bronze", "bronze_yellow_record"].row_count == week.row_count


def test_landing_one_table_reports_its_weeks(spark, sf001, tmp_path):
    landed = layers.bronze_yellow_record(spark, sf001, str(tmp_path))
    counts = {r[0]: r[1] for r in landed.groupBy("slice_start").count().collect()}
    lines = RunLog(run_lake(spark, "", str(tmp_path))).read().collect()
    assert {r.slice_start: r.row_count for r in lines} == {s: counts.get(s, 0) for s in CALENDAR.starts()}
    assert {r.column_count for r in lines} == {19}
    layers.bronze_green_record(spark, sf001, str(tmp_path))
    green = RunLog(run_lake(spark, "", str(tmp_path))).read().where("table_name = 'bronze_green_record'").first()
    assert (green.slice_start, green.column_count) == (None, 20)


def test_dashboard_leaves_published_tables_alone(spark, sf001, odd):
    published = publish.publish_star(spark, sf001).collect()
    publish.warehouse_dashboard(spark, odd).collect()
    assert {r.table_name: r.row_count for r in published} == {
        t: spark.table(f"warehouse.{t}").count() for t in ("pickup", "dropoff", "payment", "info", "fhv_info")
    }
