"""Give each posted metric event to the run that was under way when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecache.operators.ordering import global_positions

SLOT_SECONDS = 3600


def run_spans(requests: DataFrame) -> DataFrame:
    """``(run_id, start, stop)``: from a run's first request to that of the next run.

    Of runs that start at the same instant only the one with the greatest name has a span. The last
    run's ``stop`` is null.
    """
    starts = requests.groupBy("run_id").agg(F.min("ts").alias("start")).groupBy("start").agg(F.max("run_id").alias("run_id"))
    placed = global_positions(starts, [F.col("start")], name="place")
    following = placed.select((F.col("place") - 1).alias("place"), F.col("start").alias("stop"))
    return placed.join(following, "place", "left").select("run_id", "start", "stop")


def assign_runs(events: DataFrame, spans: DataFrame, time: str = "ts") -> DataFrame:
    """Add ``run_id``, the run with the latest start at or before the event; null before the first start.

    Spans and events meet in hours: a span has a row for every hour that it touches, so this is an
    equi-join with an exact test behind it, and every event stays one row.
    """
    def hour(column: str | F.Column) -> F.Column:
        return F.floor(F.unix_seconds(column) / SLOT_SECONDS)

    last = events.agg(F.max(time).alias("last")).first()["last"]
    end = F.greatest("start", F.coalesce("stop", F.lit(last), "start"))
    spread = spans.withColumn("slot", F.explode(F.sequence(hour("start"), hour(end))))
    under_way = (hour(F.col(f"e.{time}")) == F.col("s.slot")) & (F.col(f"e.{time}") >= F.col("s.start")) & (
        F.col("s.stop").isNull() | (F.col(f"e.{time}") < F.col("s.stop")))
    return events.alias("e").join(spread.alias("s"), under_way, "left").select("e.*", "s.run_id")
