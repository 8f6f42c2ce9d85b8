"""Metric envelopes posted to the collector: ``{"evento": ..., "datos": {"key": ..., "t_res": ...}}``.

A body is valid when it is one JSON object whose ``evento`` is a JSON string and whose
``datos`` is a JSON object. A valid post becomes one metric log row stamped with its
arrival time; an invalid one goes to quarantine with its id and body.

JSON numbers must keep the text they were written with ('5e-05' stays '5e-05'), which
Spark's JSON functions do not keep, so parsing is one small Arrow-batched pandas function;
everything around it is built-in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecache.functions import round_exact


# Ship this module's functions to the Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawNumber(str):
    """A JSON number kept as the text it was written with."""


def _text(value) -> str:
    """A payload value as log text: strings unquoted, numbers as written, missing as ''."""
    if value is None:
        return ""
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "True" if value else "False"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """Text with each half of a broken surrogate pair, which UTF-8 cannot hold, as ``?``."""
    return text.encode("utf-8", "replace").decode("utf-8")


def parse_body(body: str | None) -> tuple[bool, str | None, str | None, str | None]:
    """(valid, event, key, latency) of one posted body."""
    if not body:
        return False, None, None, None
    try:
        obj = json.loads(body, parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=_RawNumber)
    except (ValueError, RecursionError):
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None
    event, data = obj.get("evento"), obj.get("datos")
    if type(event) is not str or not isinstance(data, dict):
        return False, None, None, None
    return True, *map(_storable, (event, _text(data.get("key")), _text(data.get("t_res"))))


ENVELOPE_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("event", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("latency_s", T.StringType()),
])


@F.pandas_udf(ENVELOPE_TYPE)
def parse_envelope(bodies: pd.Series) -> pd.DataFrame:
    parsed = [parse_body(b) for b in bodies]
    return pd.DataFrame(parsed, columns=["valid", "event", "request_key", "latency_s"])


def parsed_posts(posts: DataFrame) -> DataFrame:
    """Every post with its parse: post_id, ts (arrival), body, valid, event, request_key, latency_s."""
    return posts.select("post_id", F.col("received_at").alias("ts"), "body", parse_envelope("body").alias("p")).select(
        "post_id", "ts", "body", "p.valid", "p.event", "p.request_key", "p.latency_s")


def log_rows(parsed: DataFrame) -> DataFrame:
    """Valid posts as metric log rows."""
    return parsed.where(F.col("valid")).select("post_id", "ts", "event", "request_key", "latency_s")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Invalid posts, kept whole for inspection."""
    return parsed.where(~F.col("valid")).select("post_id", "body")


def collector_totals(rows: DataFrame) -> DataFrame:
    """The collector's running statistics over valid log rows: received, exact-text hits,
    misses and errors, and hits / (hits + misses) to 4 decimals (0 when none)."""
    e = F.col("event")
    agg = rows.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(e == "hit").alias("hits"),
        F.count_if(e == "miss").alias("misses"),
        F.count_if(e == "error").alias("errors"),
    )
    decided = F.col("hits") + F.col("misses")
    return agg.select("received", "hits", "misses", "errors",
                      F.when(decided > 0, round_exact(F.col("hits") / decided, 4)).otherwise(F.lit(0.0)).alias("hit_rate"))
