"""Dashboard reports for a date range, from the raw sources or from a published star.

The `*_over` functions take a `Star`, such as one read back from the
warehouse, and join its fact to its event and payment tables. The public
`(spark, source_dir, ...)` functions give the same rows straight from the
source trips (`operators.reports.trip_detail`): with content-derived keys the
star's joins only hand each trip its own values back, so the report reads the
trips once, filtered at the scan, with no shuffle before its own aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.calendar import WeekCalendar, as_date
from fleetstar.operators import reports as R
from fleetstar.operators.gold import Star
from fleetstar.operators.slicing import fleet_trips
from fleetstar.operators.zones import Zones
from fleetstar.plans.star import CALENDAR, build_star
from fleetstar.schemas import METERED
from fleetstar.sources.tables import Sources, read_table

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2023, 1, 10)
MONTH_END = dt.date(2023, 1, 31)


def source_star(spark: SparkSession, source_dir: str, null_safe: bool = False) -> Star:
    return build_star(Sources.parquet(spark, source_dir), null_safe=null_safe)


def source_detail(
    spark: SparkSession,
    source_dir: str,
    side: str,
    start,
    end,
    null_safe: bool = False,
    with_fleet: bool = False,
    calendar: WeekCalendar = CALENDAR,
) -> DataFrame:
    """Metered trip detail for a date range, as the star gives it, read from the source tables."""
    sources = Sources.parquet(spark, source_dir, ("yellow_record", "green_record", "long_lat"))
    trips = {f: fleet_trips(sources[f.table], f, calendar) for f in METERED}
    return R.trip_detail(trips, Zones(sources["long_lat"]), side, start, end, null_safe, with_fleet)


# ---------------------------------------------------------------- over a star


def weekly_figures(detail: DataFrame, calendar: WeekCalendar = CALENDAR) -> DataFrame:
    """Headline figures per pickup week and fleet of pickup detail carrying a `fleet` column."""
    keyed = R.located(detail).select("*", calendar.slice_start(F.col("pickup_datetime")).alias("slice_start"))
    return R.grouped_kpis(keyed, ["slice_start", "fleet"]).select("slice_start", "fleet", "trips", *R.FIGURES)


def weekly_kpis_over(star: Star, calendar: WeekCalendar = CALENDAR) -> DataFrame:
    """Headline pickup figures per week and metered fleet; a week's range is [W, W + days - 1]."""
    last = calendar.end - dt.timedelta(days=1)
    detail = R.event_detail(star, "pickup", calendar.anchor, last, keep_key=True)
    fleet = F.when(F.col("PickUpID").startswith("Y"), F.lit("yellow")).when(
        F.col("PickUpID").startswith("G"), F.lit("green")
    )
    return weekly_figures(detail.withColumn("fleet", fleet), calendar)


def zone_figures(detail: DataFrame) -> DataFrame:
    """Headline figures and trip count per pickup zone."""
    return R.grouped_kpis(detail, ["PULocationID"]).select("PULocationID", "trips", *R.FIGURES)


@dataclass
class Dashboard:
    """Everything the dashboard page shows for one side and date range."""

    side: str
    totals: DataFrame  # one row: trips, markers and the headline figures
    markers: DataFrame
    tip_vs_fare: DataFrame
    tax_by_fare: DataFrame
    series: DataFrame

    @property
    def kpis(self) -> DataFrame:
        """The headline figures alone."""
        return self.totals.select(*R.FIGURES)

    def long_form(self) -> DataFrame:
        """All parts in one table: section, coordinates, location_id, measure, value."""
        dbl = T.DoubleType()
        cols = ["section", "longitude", "latitude", "location_id", "measure", "value"]
        coord = T.DecimalType(13, 10)
        none_coord = F.lit(None).cast(coord)
        kpi = self.kpis.unpivot([], R.FIGURES, "measure", "value").select(
            F.lit("kpi").alias("section"),
            none_coord.alias("longitude"),
            none_coord.alias("latitude"),
            F.lit(None).cast("int").alias("location_id"),
            "measure",
            F.col("value").cast(dbl).alias("value"),
        )
        markers = self.markers.select(
            F.lit("marker").alias("section"),
            "longitude",
            "latitude",
            "location_id",
            F.lit("radius").alias("measure"),
            F.col("radius").alias("value"),
        )
        scatter = self.tip_vs_fare.unpivot(
            ["longitude", "latitude"], ["tip_amount", "fare_amount"], "measure", "value"
        ).select(
            F.lit("tip_vs_fare").alias("section"),
            "longitude",
            "latitude",
            F.lit(None).cast("int").alias("location_id"),
            "measure",
            "value",
        )
        tax = self.tax_by_fare.select(
            F.lit("tax_by_fare").alias("section"),
            none_coord.alias("longitude"),
            none_coord.alias("latitude"),
            F.lit(None).cast("int").alias("location_id"),
            F.concat(F.lit("mta_tax_total@fare="), F.coalesce(F.col("fare_amount").cast("string"), F.lit("NULL"))).alias(
                "measure"
            ),
            F.col("mta_tax_total").alias("value"),
        )
        series = self.series.select(F.lit("series").alias("section"), "longitude", "latitude", "location_id", "measure", "value")
        out = kpi.select(*cols)
        for part in (markers, scatter, tax, series):
            out = out.unionByName(part.select(*cols))
        return out


def dashboard_over(star: Star, side: str = "pickup", start=DEFAULT_START, end=DEFAULT_END) -> Dashboard:
    """The dashboard for `side` over a star."""
    return dashboard_of(R.event_detail(star, side, start, end), side)


def dashboard_of(detail: DataFrame, side: str) -> Dashboard:
    """The dashboard from one side's detail: figures over all located trips, the rest over one kept trip per pair.

    Everything derives from one aggregation of the detail by coordinate pair,
    checkpointed to the shared checkpoint folder: the trips are read once for
    the whole page, and the page's parts read a table of at most one row per
    zone coordinate pair. (Left lazy, each part would prune the aggregation to
    its own columns and read the trips again.)
    """
    pairs = R.pair_summary(detail, side).checkpoint(eager=True)
    kept = R.kept_from_pairs(pairs)
    return Dashboard(
        side=side,
        totals=R.totals_from_pairs(pairs),
        markers=R.zone_markers(kept, side),
        tip_vs_fare=R.tip_vs_fare(kept),
        tax_by_fare=R.tax_by_fare(kept),
        series=R.measure_series(kept, side),
    )


# ---------------------------------------------------------------- from the sources


def pickup_detail(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Metered trips picked up in [start_date, end_date] with place, coordinates and charges."""
    return source_detail(spark, source_dir, "pickup", start_date, end_date)


def dropoff_detail(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Metered trips dropped off in [start_date, end_date] with place, coordinates and charges."""
    return source_detail(spark, source_dir, "dropoff", start_date, end_date)


def pickup_kpis(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Headline figures (distance, passengers, tip, fare, total) of located pickups in the range."""
    return R.kpis(source_detail(spark, source_dir, "pickup", start_date, end_date))


def dropoff_kpis(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Headline figures of located dropoffs in the range."""
    return R.kpis(source_detail(spark, source_dir, "dropoff", start_date, end_date))


def pickup_kpis_null_safe(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Headline pickup figures over the star whose key lookups let NULL match NULL."""
    return R.kpis(source_detail(spark, source_dir, "pickup", start_date, end_date, null_safe=True))


def _kept(spark: SparkSession, source_dir: str, side: str, start, end) -> DataFrame:
    return R.first_per_location(source_detail(spark, source_dir, side, start, end), side)


def pickup_zone_markers(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """One marker per pickup coordinate pair, radius scaled from the zone id."""
    return R.zone_markers(_kept(spark, source_dir, "pickup", start_date, end_date), "pickup")


def dropoff_zone_markers(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """One marker per dropoff coordinate pair, radius scaled from the zone id."""
    return R.zone_markers(_kept(spark, source_dir, "dropoff", start_date, end_date), "dropoff")


def zone_markers_by_trip_count(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Pickup markers with radius scaled from the number of trips at each pair."""
    return R.markers_by_trip_count(source_detail(spark, source_dir, "pickup", start_date, end_date), "pickup")


def tip_vs_fare(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Tip and fare of the one pickup kept per coordinate pair."""
    return R.tip_vs_fare(_kept(spark, source_dir, "pickup", start_date, end_date))


def tax_by_fare(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """MTA tax summed per fare value over the kept pickups."""
    return R.tax_by_fare(_kept(spark, source_dir, "pickup", start_date, end_date))


def measure_series(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Six measures of the kept pickups in long form."""
    return R.measure_series(_kept(spark, source_dir, "pickup", start_date, end_date), "pickup")


def all_zone_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A marker for every zone row, radius scaled from LocationID."""
    return R.all_zone_markers(read_table(spark, source_dir, "long_lat"))


def weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline pickup figures per week and metered fleet."""
    last = CALENDAR.end - dt.timedelta(days=1)
    return weekly_figures(source_detail(spark, source_dir, "pickup", CALENDAR.anchor, last, with_fleet=True))


def pickup_zone_kpis(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=MONTH_END) -> DataFrame:
    """Headline pickup figures per pickup zone, coordinates not required."""
    return zone_figures(source_detail(spark, source_dir, "pickup", start_date, end_date))


def dashboard_report(
    spark: SparkSession, source_dir: str, side: str = "pickup", start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Figures, markers and chart series of the dashboard page for one side, in long form."""
    detail = source_detail(spark, source_dir, side, as_date(start_date), as_date(end_date))
    return dashboard_of(detail, side).long_form()
