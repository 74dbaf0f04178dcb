"""The zone table is broadcast only under its size bound; above it the join shuffles and gives the same rows."""

from __future__ import annotations

import contextlib
import io

from fleetstar.operators.zones import Zones
from fleetstar.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_under_the_bound(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        zones = read_table(spark, odd, "long_lat")
        trips = read_table(spark, odd, "yellow_record").select("PULocationID")
        small = Zones(zones).add_coordinates(trips, "PULocationID")
        large = Zones(zones, max_rows=10).add_coordinates(trips, "PULocationID")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count()
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
