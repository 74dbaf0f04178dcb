"""Stable content-derived surrogate keys.

A key is the fleet letter, the slice's first day as yyyyMMdd when the fleet is
loaded by slice, and what tells the natural key from others. For an event that
is its time and zone, written out: neighbouring trips then have like keys, which
stored and shuffled tables compress to a fraction of a digest's size, and two
events never share a key. For a combination of many values it is a 128-bit
digest written as 32 hex digits: two 64-bit xxHash values of the typed column
values, computed with different seeds. Each value is hashed together with a flag
saying whether it is NULL, so (1, NULL) and (NULL, 1) differ, and values are
hashed one after another rather than concatenated, so no text inside a string
can make two rows collide. Equal values hash equally: -0.0 as 0.0, and every
NaN alike, just as equality and grouping treat them.

Because the key depends only on the row's values, the same trip gets the same
key in every run, order and partitioning, and a fact can compute the key of its
dimension row without joining to it. Hashing typed values needs no formatting
of numbers or timestamps as text, so a key costs little CPU per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seeds of the two 64-bit halves of a digest.
SEEDS = (1, 2)
# Stands for a missing place in the four hex digits of an event key.
NO_PLACE = 0xFFFF


def _half(seed: int, values: list[Column]) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), *values))), 16, "0")


def row_digest(cols: Sequence[Column]) -> list[Column]:
    """128 bits that tell rows apart by the values of `cols`, as two 64-bit numbers; never NULL."""
    values = [v for c in cols for v in (c, c.isNull())]
    return [F.xxhash64(F.lit(seed), *values) for seed in SEEDS]


def packed_key(key: Column) -> Column:
    """A key of `scoped_key` in about half its bytes, for shuffles; any other text stays as it is. Equal only for equal keys."""
    made = key.rlike("^[A-Z]([0-9]{8})?([0-9a-f]{12}|[0-9a-f]{32})$")
    # With or without a slice, keys that end in 12 digits are shorter than those that end in 32.
    digits = F.when(F.length(key) < 32, 12).otherwise(32)
    short = F.concat(F.encode(F.substr(key, F.lit(1), F.length(key) - digits), "UTF-8"), F.unhex(F.right(key, digits)))
    return F.when(made, F.concat(F.lit(b"\x01"), short)).otherwise(F.concat(F.lit(b"\x00"), F.encode(key, "UTF-8")))


def content_hash(cols: Sequence[tuple[Column, T.DataType]]) -> Column:
    """32 hex digits identifying several typed values; never NULL."""
    values: list[Column] = []
    for col, dtype in cols:
        typed = col.cast(dtype)
        values += [typed, typed.isNull()]
    return F.concat(*[_half(seed, values) for seed in SEEDS])


def moment_and_place(ts: Column, place: Column) -> Column:
    """Text that names a TIMESTAMP_NTZ, exact to the microsecond, and a number; never NULL, and equal only for equal values.

    Usually 12 hex digits: 8 for the seconds since 1970, 4 for the place (`ffff` if NULL). What these can't hold is
    written `_<seconds>_<place>`, with nothing for a NULL.
    """
    exact = (ts - F.lit("1970-01-01").cast(T.TimestampNTZType())).cast("interval second").cast("decimal(20,6)")
    seconds = exact.cast("bigint")
    short = (exact == seconds) & seconds.between(0, 2**32 - 1) & (place.isNull() | place.between(0, NO_PLACE - 1))
    digits = F.lpad(F.lower(F.hex(seconds * (NO_PLACE + 1) + F.coalesce(place, F.lit(NO_PLACE)))), 12, "0")
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (exact, place)]
    return F.when(short, digits).otherwise(F.concat(F.lit("_"), parts[0], F.lit("_"), parts[1]))


def scoped_key(letter: str, slice_start: Column | None, content: Column) -> Column:
    """Fleet letter, then the slice label when there is one, then the text that identifies the values."""
    parts = [F.lit(letter)]
    if slice_start is not None:
        parts.append(F.date_format(slice_start, "yyyyMMdd"))
    parts.append(content)
    return F.concat(*parts)
