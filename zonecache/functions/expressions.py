"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equirectangular scale: kilometres per degree of latitude.
KM_PER_DEGREE = 111.32

# A decimal number as people and Python print it: optional sign, digits with an
# optional fraction (or a bare fraction) and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around text values: space, tab, line feed, vertical tab, form feed,
# carriage return.
SPACE_CHARS = " \t\n\x0b\x0c\r"

# Local ISO date-time as Python's isoformat() writes it: seconds, optional fraction.
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so it never passes a comparison (Spark orders NaN above every number)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (plain ``trim`` only removes spaces)."""
    return F.trim(col_of(c), F.lit(SPACE_CHARS))


def parse_decimal(c: str | Column) -> Column:
    """Read text as a double: surrounding space removed; empty, unreadable or NaN text gives null.

    Only decimal text passes the pattern, so the cast can never yield NaN.
    """
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def to_double(c: str | Column) -> Column:
    """Any input (text or number) as a double, with unparsable text and NaN as null."""
    return nan_to_null(parse_decimal(col_of(c).cast("string")))


def round_exact(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals: the decimal value nearest the exact binary double, ties to even.

    This is how Python's ``round(float, n)`` behaves (0.125 -> 0.12, 2.675 -> 2.67,
    0.025 -> 0.03). Spark's ``round``/``bround`` round the shortest decimal text instead, so
    they differ on such values. ``format_number`` with a plain pattern formats the exact
    binary value with half-even rounding.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    c, unit = col_of(c).cast("double"), Decimal(1).scaleb(-digits)
    # Below one unit the formatter takes the double next to half a unit for the exact half.
    half = float(unit / 2)
    up = F.abs(c) >= half if Decimal(half) > unit / 2 else F.abs(c) > half
    return F.when(F.abs(c) < float(unit), F.when(up, F.signum(c) * float(unit)).otherwise(F.lit(0.0))).otherwise(
        F.call_function("format_number", c, F.lit(pattern)).try_cast("double"))


def round_scaled(c: str | Column, digits: int) -> Column:
    """Round as NumPy does: multiply by 10^digits, round half to even, divide back."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def threshold_text(c: str | Column) -> Column:
    """Text of a double as Python prints it: 0.7, 0.0001, 5e-05, 10000000.0, 1e+16."""
    value = col_of(c).cast("double")
    text, size = value.cast("string"), F.abs(value)
    # Spark writes an exponent below 0.001 and from ten million on; a decimal has none.
    plain = F.rtrim(value.cast("decimal(38,21)").cast("string"), F.lit("0"))
    plain = F.concat(plain, F.when(plain.endswith("."), "0").otherwise(""))
    digits, power = F.regexp_extract(text, r"^(.*?)(\.0)?E", 1), F.regexp_extract(text, r"E-?(\d+)$", 1)
    short = F.concat(digits, F.when(size < 1, "e-").otherwise("e+"), F.when(F.length(power) < 2, "0").otherwise(""), power)
    return F.when(~text.contains("E"), text).when((size >= 1e-4) & (size < 1e16), plain).otherwise(short)


def box_area_km2(lat_min: Column, lat_max: Column, lon_min: Column, lon_max: Column) -> Column:
    """Equirectangular area of a latitude/longitude box in km^2.

    ``|dlat * 111.32 * dlon * |111.32 * cos(mid_lat * pi / 180)||``, evaluated in this order.
    """
    mid = (lat_min + lat_max) / F.lit(2.0)
    km_per_lon = F.abs(F.lit(KM_PER_DEGREE) * F.cos(mid * F.lit(math.pi) / F.lit(180.0)))
    return F.abs((lat_max - lat_min) * F.lit(KM_PER_DEGREE) * (lon_max - lon_min) * km_per_lon)


def inside_box(lat: Column, lon: Column, lat_min: Column, lat_max: Column,
               lon_min: Column, lon_max: Column) -> Column:
    """A point is inside a box when all four bounds hold, inclusively."""
    return (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max)


def histogram_bucket(x: str | Column, bins: str | Column) -> Column:
    """Bucket of ``x`` among ``bins`` equal-width buckets on [0, 1], or null when not countable.

    Edges are ``i * (1 / bins)`` as doubles with the last edge 1.0. Buckets are half-open
    except the last, which also holds 1.0. ``floor(x * bins)`` alone is off by one on edges
    such as 0.6 with 5 buckets, so the first guess is corrected against the real edges.
    """
    x = col_of(x)
    b = col_of(bins).cast("long")
    step = F.lit(1.0) / b.cast("double")
    guess = F.least(F.floor(x * b.cast("double")), b - 1)
    bucket = (
        F.when(x < guess * step, guess - 1)
        .when((guess < b - 1) & (x >= (guess + 1) * step), guess + 1)
        .otherwise(guess)
    )
    countable = x.isNotNull() & ~F.isnan(x) & (x >= 0.0) & (x <= 1.0) & (b >= 1)
    return F.when(countable, bucket.cast("int"))


def bucket_lower_edge(bucket: str | Column, bins: str | Column) -> Column:
    return col_of(bucket).cast("double") * (F.lit(1.0) / col_of(bins).cast("double"))


def bucket_upper_edge(bucket: str | Column, bins: str | Column) -> Column:
    b, i = col_of(bins), col_of(bucket)
    return F.when(i + 1 >= b, F.lit(1.0)).otherwise(bucket_lower_edge(i + 1, b))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def epoch_micros_local(c: str | Column) -> Column:
    """Microseconds since 1970-01-01T00:00 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(c))


def parse_local_time(c: str | Column) -> Column:
    """Text 'YYYY-MM-DDTHH:MM:SS[.ffffff]' as TIMESTAMP_NTZ; any other text gives null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_LOCAL_TIME), c.try_cast("timestamp_ntz"))
