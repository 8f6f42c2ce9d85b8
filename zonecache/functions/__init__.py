"""Scalar column expressions (rounding, parsing, bucketing, geometry) built from Spark built-ins."""

from zonecache.functions.expressions import (
    DECIMAL_TEXT,
    KM_PER_DEGREE,
    SPACE_CHARS,
    box_area_km2,
    bucket_lower_edge,
    bucket_upper_edge,
    epoch_micros_local,
    histogram_bucket,
    inside_box,
    nan_to_null,
    parse_decimal,
    parse_local_time,
    round_exact,
    round_scaled,
    safe_ratio,
    strip_space,
    threshold_text,
    to_double,
)

__all__ = [
    "DECIMAL_TEXT", "KM_PER_DEGREE", "SPACE_CHARS", "box_area_km2", "bucket_lower_edge",
    "bucket_upper_edge", "epoch_micros_local", "histogram_bucket", "inside_box", "nan_to_null",
    "parse_decimal", "parse_local_time", "round_exact", "round_scaled", "safe_ratio",
    "strip_space", "threshold_text", "to_double",
]
