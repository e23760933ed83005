"""Geohash and great-circle distance as native Spark column expressions.

Everything here composes built-in functions, so it runs inside whole-stage
code generation and works the same in batch and streaming plans.

Geohash: a precision-p hash has 5p bits; longitude gets ceil(5p/2) of them and
latitude floor(5p/2), interleaved starting with longitude. Each axis index is
the number of bisection steps that went to the upper half, where a value lying
exactly on a midpoint goes up. The bits are written in base 32 with the
alphabet below.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Spark's conv() writes base-32 digits with this alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

EARTH_RADIUS_KM = 6371.0
MAX_PRECISION = 12
CELL_PRECISION = 8


def _bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) for a precision."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def valid_position(lat: Column, lon: Column) -> Column:
    """Non-null, not NaN and inside [-90, 90] x [-180, 180]."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def has_fix(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not NaN (range is not checked)."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def _axis_index(v: Column, span: float, nbits: int) -> Column:
    """Bisection index of `v` in [-span/2, span/2] cut into 2**nbits cells.

    A first guess by division is corrected against the exact cell borders
    k * span / 2**nbits (exactly representable), so values on or next to a
    border land where repeated bisection would put them: on the upper side.
    """
    cells = float(2 ** nbits)
    half = 2 ** (nbits - 1)
    g = F.floor(v * F.lit(cells / span))

    def border(k: Column) -> Column:
        return k * F.lit(span) / F.lit(cells)

    k = F.when(border(g) > v, g - 1).when(border(g + 1) <= v, g + 1).otherwise(g)
    return F.least(F.greatest(k + half, F.lit(0)), F.lit(int(cells) - 1))


def _interleave(xi: Column, yi: Column, lon_bits: int, lat_bits: int) -> Column:
    """Interleave two axis indexes into one long, longitude bit first.

    Written as an OR of single shifted bits: each index appears once per
    bit, and Spark's subexpression elimination computes it once per row.
    """
    total = lon_bits + lat_bits
    lon_off, lat_off = (1, 0) if total % 2 == 0 else (0, 1)
    terms = [F.shiftleft(F.shiftright(xi, i).bitwiseAND(F.lit(1)), 2 * i + lon_off) for i in range(lon_bits)]
    terms += [F.shiftleft(F.shiftright(yi, j).bitwiseAND(F.lit(1)), 2 * j + lat_off) for j in range(lat_bits)]
    return functools.reduce(lambda a, b: a.bitwiseOR(b), terms)


def _deinterleave(code: Column, precision: int) -> tuple[Column, Column]:
    """Split a geohash long of `precision` characters into (lon index, lat index)."""
    lon_bits, lat_bits = _bits(precision)
    total = lon_bits + lat_bits
    lon_off, lat_off = (1, 0) if total % 2 == 0 else (0, 1)
    xs = [F.shiftleft(F.shiftright(code, 2 * i + lon_off).bitwiseAND(F.lit(1)), i) for i in range(lon_bits)]
    ys = [F.shiftleft(F.shiftright(code, 2 * j + lat_off).bitwiseAND(F.lit(1)), j) for j in range(lat_bits)]
    return (functools.reduce(lambda a, b: a.bitwiseOR(b), xs),
            functools.reduce(lambda a, b: a.bitwiseOR(b), ys))


def with_geohash_code(df: DataFrame, lat: str, lon: str, out: str,
                      precision: int = CELL_PRECISION) -> DataFrame:
    """Add `out`: the geohash of (lat, lon) as a long holding its 5p bits.

    Null unless the position is valid. Codes of one precision sort like
    their text, and the code at a coarser precision q is this code shifted
    right by 5 * (p - q). The two axis indexes are projected first, so the
    bit interleave reads plain columns and stays small in generated code.
    """
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"precision must be 1..{MAX_PRECISION}, got {precision}")
    lon_bits, lat_bits = _bits(precision)
    x, y = f"_{out}_x", f"_{out}_y"
    staged = (df.withColumn(x, _axis_index(F.col(lon), 360.0, lon_bits).cast("long"))
              .withColumn(y, _axis_index(F.col(lat), 180.0, lat_bits).cast("long")))
    code = _interleave(F.col(x), F.col(y), lon_bits, lat_bits)
    return staged.withColumn(out, F.when(valid_position(F.col(lat), F.col(lon)), code)).drop(x, y)


def code_to_geohash(code: Column, precision: int) -> Column:
    """Render a geohash long as its base-32 text of `precision` characters."""
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.translate(digits, _CONV_DIGITS, GEOHASH_ALPHABET)


def with_geohash(df: DataFrame, lat: str, lon: str, out: str,
                 precision: int = MAX_PRECISION) -> DataFrame:
    """Add `out`: the geohash text of (lat, lon); null for an invalid position."""
    tmp = f"_{out}_code"
    df = with_geohash_code(df, lat, lon, tmp, precision)
    return df.withColumn(out, code_to_geohash(F.col(tmp), precision)).drop(tmp)


def geohash_is_valid(hash_text: Column) -> Column:
    """1 to 12 characters, all from the geohash alphabet."""
    return F.coalesce(hash_text.rlike(r"^[0-9b-hjkmnp-z]{1,12}\z"), F.lit(False))


def geohash_to_code(hash_text: Column) -> Column:
    """Parse geohash text into its long value; null when the text is invalid."""
    digits = F.translate(hash_text, GEOHASH_ALPHABET, _CONV_DIGITS)
    return F.when(geohash_is_valid(hash_text), F.conv(digits, 32, 10).cast("long"))


def code_cell_box(code: Column, precision: int) -> Column:
    """Struct of center_lat, center_lon, lat_err, lon_err for a geohash long."""
    lon_bits, lat_bits = _bits(precision)
    xi, yi = _deinterleave(code, precision)
    lon_w = 360.0 / 2 ** lon_bits
    lat_w = 180.0 / 2 ** lat_bits
    box = F.struct(
        (yi * F.lit(lat_w) - F.lit(90.0) + F.lit(lat_w / 2)).alias("center_lat"),
        (xi * F.lit(lon_w) - F.lit(180.0) + F.lit(lon_w / 2)).alias("center_lon"),
        F.lit(lat_w / 2).alias("lat_err"),
        F.lit(lon_w / 2).alias("lon_err"),
    )
    return F.when(code.isNotNull(), box)


def with_cell_box(df: DataFrame, hash_col: str, precision: int) -> DataFrame:
    """Add center_lat, center_lon, lat_err, lon_err of the geohash text in
    `hash_col`, which should have `precision` characters.

    The centre is the exact midpoint of the cell's latitude and longitude
    intervals and the errors are their half widths. Invalid text (empty,
    longer than 12, another length, or a character outside the alphabet)
    gives nulls.
    """
    text = F.col(hash_col)
    ok = geohash_is_valid(text) & (F.length(text) == precision)
    staged = df.withColumn("_box_code", F.when(ok, geohash_to_code(text)))
    staged = staged.withColumn("_box", code_cell_box(F.col("_box_code"), precision))
    cols = [F.col(f"_box.{c}").alias(c) for c in ("center_lat", "center_lon", "lat_err", "lon_err")]
    return staged.select("*", *cols).drop("_box", "_box_code")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    d = 6371 * 2 * atan2(sqrt(a), sqrt(1 - a)),
    a = sin^2(dlat / 2) + cos(lat1) cos(lat2) sin^2(dlon / 2).
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


HAVERSINE_SQL_BODY = (
    "6371.0 * 2 * atan2(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * "
    "cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)), sqrt(1 - (pow(sin(radians(lat2 - lat1) / 2), 2) + "
    "cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))"
)


def register_distance_function(spark, name: str = "distance_km") -> str:
    """Register `name(lat1, lon1, lat2, lon2)` as a SQL function of the session.

    It is a SQL-bodied function, so Spark inlines it as native expressions.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
        f"RETURN {HAVERSINE_SQL_BODY}"
    )
    return name
