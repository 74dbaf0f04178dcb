"""Silver and gold tables against DuckDB statements of everything but their key values:
natural columns row for row, and for facts exactly which keys are NULL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetstar.plans import layer_sql as S
from fleetstar.plans import layers as P
from support import assert_same_rows

KEYS = ("PickUpID", "DropOffID", "PaymentID")


def _with_key_flags(df):
    cols = []
    for c in df.columns:
        if c in KEYS:
            name = {"PickUpID": "pickup_key_null", "DropOffID": "dropoff_key_null", "PaymentID": "payment_key_null"}[c]
            cols.append(F.col(c).isNull().alias(name))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


CASES = [
    (P.silver_yellow_pickup, S.SILVER_YELLOW_PICKUP_NATURAL_SQL, "drop"),
    (P.silver_green_payment, S.SILVER_GREEN_PAYMENT_NATURAL_SQL, "drop"),
    (P.gold_pickup, S.GOLD_PICKUP_NATURAL_SQL, "drop"),
    (P.gold_payment_table, S.GOLD_PAYMENT_NATURAL_SQL, "drop"),
    (P.gold_info_table, S.GOLD_INFO_KEY_NULLS_SQL, "flags"),
    (P.gold_info_null_safe, S.GOLD_INFO_NULL_SAFE_KEY_NULLS_SQL, "flags"),
    (P.silver_yellow_dropoff, S.SILVER_YELLOW_DROPOFF_NATURAL_SQL, "drop"),
    (P.silver_yellow_payment, S.SILVER_YELLOW_PAYMENT_NATURAL_SQL, "drop"),
    (P.silver_yellow_tripinfo, S.SILVER_YELLOW_TRIPINFO_KEY_NULLS_SQL, "flags"),
    (P.silver_green_pickup, S.SILVER_GREEN_PICKUP_NATURAL_SQL, "drop"),
    (P.silver_green_dropoff, S.SILVER_GREEN_DROPOFF_NATURAL_SQL, "drop"),
    (P.silver_green_tripinfo, S.SILVER_GREEN_TRIPINFO_KEY_NULLS_SQL, "flags"),
    (P.silver_fhv_pickup, S.SILVER_FHV_PICKUP_NATURAL_SQL, "drop"),
    (P.silver_fhv_dropoff, S.SILVER_FHV_DROPOFF_NATURAL_SQL, "drop"),
    (P.silver_fhv_info, S.SILVER_FHV_INFO_KEY_NULLS_SQL, "flags"),
    (P.gold_dropoff, S.GOLD_DROPOFF_NATURAL_SQL, "drop"),
    (P.gold_fhv_info_table, S.GOLD_FHV_INFO_KEY_NULLS_SQL, "flags"),
    (P.gold_payment_blank_fees, S.GOLD_PAYMENT_BLANK_FEES_NATURAL_SQL, "drop"),
]


@pytest.mark.parametrize("query,sql,how", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_table_matches_sql(spark, request, which, query, sql, how):
    source = request.getfixturevalue(which)
    df = query(spark, source)
    df = df.drop(*KEYS) if how == "drop" else _with_key_flags(df)
    assert assert_same_rows(df, source, sql) > 0
