"""Times at which a host is booked into several meetings at once.

The method is a sweep over time.  Each booking adds one to its hosts' load when
it starts and takes one away when it ends; the running sum is the load.  The
changes are first added up per host and moment, so the sweep's window holds one
row per moment, not one per booking, and no two bookings are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONFLICT_COLUMNS = ["host", "conflict_start", "conflict_end", "bookings", "peak_bookings"]


def occupied_times(meetings: DataFrame) -> DataFrame:
    """(host, booking_id, starts, ends, previous_end): when each booking occupies each of its hosts.

    Times of one booking that overlap or touch, for example from a moved
    meeting's documents, are joined.  ``previous_end`` is set where a booking
    occupies the host a second time.
    """
    booked = meetings.where("booking_id is not null and end_ts > start_ts")
    times = booked.select(F.explode("hosts").alias("host"), "booking_id", "start_ts", "end_ts").distinct()
    one = Window.partitionBy("host", "booking_id").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(one.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("start_ts") > reached)
    times = times.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(one))
    joined = times.groupBy("host", "booking_id", "stretch").agg(F.min("start_ts").alias("starts"), F.max("end_ts").alias("ends"))
    by_start = Window.partitionBy("host", "booking_id").orderBy("starts")
    return joined.select("host", "booking_id", "starts", "ends", F.lag("ends").over(by_start).alias("previous_end"))


def double_bookings(times: DataFrame) -> DataFrame:
    """One row per host and longest unbroken stretch with two or more bookings at once.

    ``times`` comes from :func:`occupied_times` and is read twice, so pass a
    written table.  ``bookings`` counts the different bookings in the stretch,
    ``peak_bookings`` the most at any moment of it.
    """
    begun, over = F.lit(1).alias("begun"), F.lit(1).alias("over")
    changes = times.select("host", F.col("starts").alias("at"), begun).unionByName(
        times.select("host", F.col("ends").alias("at"), over), allowMissingColumns=True
    )
    moments = changes.groupBy("host", "at").agg(F.count("begun").alias("begun"), F.count("over").alias("over"))
    timeline = Window.partitionBy("host").orderBy("at")
    loads = moments.withColumn("load", F.sum(F.col("begun") - F.col("over")).over(timeline))
    loads = loads.withColumn("before", F.col("load") - F.col("begun") + F.col("over"))
    loads = loads.withColumn("until", F.lead("at").over(timeline))
    opens = ((F.col("load") > 1) & (F.col("before") < 2)).cast("int")
    busy = loads.withColumn("stretch", F.sum(opens).over(timeline)).where("load > 1")
    # Bookings that began earlier and go on count once, at the start of the stretch.
    first = F.row_number().over(Window.partitionBy("host", "stretch").orderBy("at")) == 1
    seen = F.col("begun") + F.when(first, F.col("before") - F.col("over")).otherwise(0)
    found = busy.withColumn("seen", seen)

    stretches = found.groupBy("host", "stretch").agg(
        F.min("at").alias("conflict_start"),
        F.max("until").alias("conflict_end"),
        F.sum("seen").alias("seen"),
        F.max("load").alias("peak_bookings"),
    )
    # A booking that comes back within the same stretch was counted twice.
    back = times.where("previous_end is not null").select("host", F.col("starts").alias("at"), "previous_end")
    back = back.join(found.select("host", "at", "stretch"), ["host", "at"]).join(
        stretches.select("host", "stretch", "conflict_start"), ["host", "stretch"]
    )
    again = back.where("previous_end > conflict_start").groupBy("host", "stretch").agg(F.count(F.lit(1)).alias("again"))
    counted = F.col("seen") - F.coalesce("again", F.lit(0))
    return stretches.join(again, ["host", "stretch"], "left").withColumn("bookings", counted).select(*CONFLICT_COLUMNS)
