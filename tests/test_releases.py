"""Releases of the star: all tables switch together, faulty ones are refused, earlier ones come back."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from uuid import uuid4

import pytest

from fleetstar.operators.gold import GOLD_COLUMNS
from fleetstar.plans.releases import Releases
from fleetstar.plans.star import build_star
from fleetstar.sources.tables import Sources


@pytest.fixture(scope="module")
def releases(spark, sf001, tmp_path_factory) -> Releases:
    """Two good releases, the first with half of each table, and one without payments."""
    made = Releases(spark, str(tmp_path_factory.mktemp("releases")), f"releases_{uuid4().hex[:8]}")
    star = build_star(Sources.parquet(spark, sf001))
    half = type(star)(**{name: df.limit(df.count() // 2) for name, df in star.tables().items()})
    assert made.live() == 0 and made.log().isEmpty()
    assert made.publish(half, passes=lambda stored: True) == 1 and made.live() == 1
    assert made.publish(star) == 2 and made.live() == 2
    assert made.publish(replace(star, payment=star.payment.limit(0))) == 3 and made.live() == 2
    return made


def shown(releases: Releases) -> tuple:
    counts = ", ".join(f"(SELECT count(*) FROM `{releases.database}`.{t})" for t in GOLD_COLUMNS)
    return tuple(releases.spark.sql(f"SELECT {counts}").first())


def stored(releases: Releases, release: int) -> tuple:
    rows = {r.table_name: r.row_count for r in releases.log().where(f"release = {release}").collect()}
    return tuple(rows[t] for t in GOLD_COLUMNS)


def test_views_show_the_live_release(releases):
    assert shown(releases) == stored(releases, 2) != stored(releases, 1)
    for name, columns in GOLD_COLUMNS.items():
        assert releases.spark.table(f"`{releases.database}`.{name}").columns == columns
    status = {(r.release, r.status) for r in releases.summary().collect()}
    assert status == {(1, "earlier"), (2, "live"), (3, "refused")}


def test_earlier_release_comes_back_and_refused_ones_do_not(releases):
    releases.go_live(1)
    assert shown(releases) == stored(releases, 1)
    for missing in (3, 4):
        with pytest.raises(ValueError):
            releases.go_live(missing)
    releases.go_live(2)
    assert shown(releases) == stored(releases, 2)


def test_only_the_live_folder_is_read(releases):
    plan = releases.spark.table(f"`{releases.database}`.info")._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in plan


def test_no_query_mixes_releases(releases):
    """Readers run while another thread switches back and forth."""
    whole = {stored(releases, 1), stored(releases, 2)}
    with ThreadPoolExecutor(4) as pool:
        switching = pool.submit(lambda: [releases.go_live(1 + i % 2) for i in range(12)])
        seen = set()
        while not switching.done():
            seen |= {f.result() for f in [pool.submit(shown, releases) for _ in range(3)]}
        switching.result()
    assert seen <= whole
