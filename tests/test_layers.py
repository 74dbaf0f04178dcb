"""Landing, rerun and whole-month jobs against reference SQL, and slice replacement on the lake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetstar.plans import layer_sql as S
from fleetstar.plans import layers as P
from fleetstar.plans import merge, publish
from fleetstar.plans.star import CALENDAR, land_bronze, run_lake
from fleetstar.schemas import YELLOW_SCHEMA
from fleetstar.sources.tables import Sources
from support import assert_same_rows

CASES = [
    (P.bronze_yellow_record, S.BRONZE_YELLOW_RECORD_SQL),
    (P.bronze_green_record, S.BRONZE_GREEN_RECORD_SQL),
    (P.bronze_fhv_record, S.BRONZE_FHV_RECORD_SQL),
    (P.bronze_long_lat, S.BRONZE_LONG_LAT_SQL),
    (P.ingest_month, S.INGEST_MONTH_SQL),
    (P.rerun_week_slice, S.RERUN_WEEK_SLICE_SQL),
    (P.star_schema_month, S.STAR_SIZES_SQL),
    (publish.publish_star, S.PUBLISH_STAR_SQL),
    (merge.merge_week_into_gold, S.MERGE_WEEK_INTO_GOLD_SQL),
    (publish.export_csv, S.EXPORT_CSV_SQL),
    (publish.extract_by_query, S.EXTRACT_BY_QUERY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layer_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), source, sql)


def test_rerun_replaces_one_week_even_when_empty(spark, sf001):
    lake = run_lake(spark, "test-rerun")
    sources = Sources.parquet(spark, sf001)
    land_bronze(sources, lake)
    before = {
        r.slice_start: r.n
        for r in lake.read_sliced("bronze", "yellow_record", YELLOW_SCHEMA).groupBy("slice_start").agg(F.count("*").alias("n")).collect()
    }
    week = CALENDAR.starts()[2]
    emptied = sources.with_table("yellow_record", sources["yellow_record"].where(F.lit(False)))
    P.rerun_slice(spark, emptied, lake, week)
    P.rerun_slice(spark, emptied, lake, week)  # a second run after a stop changes nothing
    after = {
        r.slice_start: r.n
        for r in lake.read_sliced("bronze", "yellow_record", YELLOW_SCHEMA).groupBy("slice_start").agg(F.count("*").alias("n")).collect()
    }
    expected = dict(before)
    expected.pop(week)
    assert after == expected
    P.rerun_slice(spark, sources, lake, week)
    restored = lake.read_slice("bronze", "yellow_record", YELLOW_SCHEMA, week).count()
    assert restored == before[week]


def test_silver_tables_write_by_week(spark, sf001):
    df = P.silver_yellow_pickup(spark, sf001)
    assert df.columns == ["slice_start", "pickup_datetime", "PULocationID", "PickUpID"]
    weeks = {r.slice_start for r in df.select("slice_start").distinct().collect()}
    assert weeks <= set(CALENDAR.starts())
    keys = df.select("PickUpID").collect()
    assert len({k.PickUpID for k in keys}) == len(keys)


def test_load_stops_on_a_drifted_source(spark, sf001):
    import tempfile

    from fleetstar.sources.tables import read_table
    from fleetstar.sources.validation import SchemaMismatch

    drifted = tempfile.mkdtemp(prefix="drifted-")
    for table in ("green_record", "fhv_record", "long_lat"):
        read_table(spark, sf001, table).write.parquet(f"{drifted}/{table}.parquet")
    yellow = read_table(spark, sf001, "yellow_record").withColumn("PULocationID", F.col("PULocationID").cast("double"))
    yellow.write.parquet(f"{drifted}/yellow_record.parquet")
    for job in (P.ingest_month, P.star_schema_month, P.bronze_yellow_record):
        with pytest.raises(SchemaMismatch):
            job(spark, drifted)
    assert P.bronze_green_record(spark, drifted).count() > 0
