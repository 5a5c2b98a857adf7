"""What portal users look at: cameras by the hour, wellbores by the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borehole.functions import columns as C
from borehole.operators.sessions import token_timeline
from borehole.session import materialize

HOUR = 3600


def camera_load(log: DataFrame) -> DataFrame:
    """Per hour, how long cameras were watched, by how many users, and the most streams at once.

    Streams are first added up per second, so finding the peak of an hour
    takes at most 3,600 rows however many streams ran in it.
    """
    streams = token_timeline(log).where("kind = 'action' and opened and stop_t > start_t").select("user_id", "start_t", "stop_t")
    hours = F.sequence(C.floor_div(F.col("start_t"), HOUR), C.floor_div(F.col("stop_t") - 1, HOUR))
    begin = F.col("hour") * HOUR
    parts = materialize(streams.withColumn("hour", F.explode(hours)).select(
        "user_id", "hour", F.greatest("start_t", begin).alias("start"), F.least("stop_t", begin + HOUR).alias("stop")))
    watched = (parts.groupBy("hour", "user_id").agg(F.sum(F.col("stop") - F.col("start")).alias("s"))
               .groupBy("hour").agg(F.sum("s").alias("watch_s"), F.count("*").alias("users")))
    steps = F.inline(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("step")),
                             F.struct(F.col("stop").alias("t"), F.lit(-1).alias("step"))))
    running = F.sum("step").over(Window.partitionBy("hour").orderBy("t"))
    peaks = (parts.select("hour", steps).groupBy("hour", "t").agg(F.sum("step").alias("step"))
             .select("hour", F.struct(running.alias("n"), (-F.col("t")).alias("t")).alias("at"))
             .groupBy("hour").agg(F.max("at").alias("at")))
    return watched.join(peaks, "hour").select(
        C.epoch_seconds_to_ts(begin).alias("hour"), "watch_s", "users", F.col("at.n").alias("peak"),
        C.epoch_seconds_to_ts(-F.col("at.t")).alias("peak_at"))


def well_attention(log: DataFrame) -> DataFrame:
    """Views of each wellbore per month in which they began: their number, users and seconds.

    A view lasts from an action on a wellbore to the next one in the same
    session, or to the session's end.
    """
    action = F.col("kind") == "action"
    events = token_timeline(log).where((F.col("kind") == "close") | action & ~F.col("late") & F.col("wellbore_id").isNotNull())
    until = F.lead("t").over(Window.partitionBy("user_id", "token").orderBy("t", "seq"))
    views = events.withColumn("seconds", until - F.col("t")).where(action).select(
        "wellbore_id", F.trunc(C.epoch_seconds_to_ts("t").cast("date"), "month").alias("month"), "user_id", "seconds")
    return (views.groupBy("wellbore_id", "month", "user_id").agg(F.count("*").alias("views"), F.sum("seconds").alias("seconds"))
            .groupBy("wellbore_id", "month").agg(F.sum("views").alias("views"), F.count("*").alias("users"),
                                                 F.sum("seconds").alias("seconds")))
