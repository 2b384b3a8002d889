"""Invitees and their bookings: who has cancelled, and which bookings are still live.

A booking has one or more invitees.  An invitee has cancelled once any document
says so, whatever the order in which documents were created or landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.numeric import safe_ratio
from bookingscope.functions.timefmt import week_start

STATUS_COLUMNS = ["meeting_id", "object_key", "booking_id", "channel", "start_ts", "first_created_at", "cancelled"]


def invitee_states(meetings: DataFrame) -> DataFrame:
    """What a set of documents says about each invitee, in a form that can be merged.

    ``latest`` is the document with the latest ``created_ts``; unreadable ones
    count as earliest, and ties go to the last ``object_key``.  Structs compare
    field by field with nulls first, so this is their maximum.
    """
    latest = F.struct("created_ts", "object_key", "booking_id", "channel", "start_ts")
    return meetings.where("meeting_id is not null").groupBy("meeting_id").agg(
        F.max(latest).alias("latest"), F.min("created_ts").alias("first_created_at"), F.max("cancels").alias("cancelled")
    )


def merge_invitee_states(states: DataFrame) -> DataFrame:
    """One state per invitee from several partial ones.

    Maximum, minimum and "any" don't depend on order or on repeats, so the
    result is the same however the documents were split, and merging some of
    them twice does no harm.
    """
    return states.groupBy("meeting_id").agg(
        F.max("latest").alias("latest"), F.min("first_created_at").alias("first_created_at"), F.max("cancelled").alias("cancelled")
    )


def invitee_status(states: DataFrame) -> DataFrame:
    """The table that readers see: the latest document's values beside each invitee's status."""
    return states.select("meeting_id", "latest.*", "first_created_at", "cancelled").select(*STATUS_COLUMNS)


def person(email: Column) -> Column:
    """An email address without regard to case and surrounding white space; empty if blank."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def rebooked_cancellations(meetings: DataFrame) -> DataFrame:
    """For each cancelled invitee, the next booking that the same person makes.

    An invitee's earliest cancellation counts.  A booking is made at its
    person's earliest document of it, and the next one is the first at or after
    the cancellation, other than the cancelled one.

    Each person's bookings and cancellations are sorted by time once and read
    backwards.  A booking occurs once per person, so the next two at any time
    are all that a cancellation may need.
    """
    known = meetings.withColumn("person", person(F.col("email"))).where("person != '' and created_ts is not null")
    cancelled = known.where("cancels and meeting_id is not null").groupBy("meeting_id").agg(
        F.min(F.struct("created_ts", "object_key", "booking_id", "channel", "person")).alias("first")
    )
    cancelled = cancelled.select("meeting_id", "first.person", "first.booking_id", "first.channel", F.col("first.created_ts").alias("at"))
    made = known.where("booking_id is not null").groupBy("person", "booking_id").agg(F.min("created_ts").alias("at"))
    later = F.lead(F.struct("booking_id", "at")).over(Window.partitionBy("person").orderBy("at", "booking_id"))
    made = made.select("person", "at", F.struct(F.struct("booking_id", "at").alias("one"), later.alias("two")).alias("next"))
    both = cancelled.unionByName(made, allowMissingColumns=True)
    # Backwards in time; a booking made at the moment of a cancellation comes before it here.
    backwards = Window.partitionBy("person").orderBy(F.desc("at"), F.col("next").isNull(), F.desc("next.one.booking_id"))
    following = F.last("next", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("next", F.when(F.col("next").isNull(), following)).where("meeting_id is not null")
    own = F.col("next.one.booking_id").eqNullSafe(F.col("booking_id"))
    chosen = F.when(own, F.col("next.two")).otherwise(F.col("next.one"))
    return found.select(
        "meeting_id",
        "booking_id",
        "channel",
        F.col("at").alias("cancelled_at"),
        chosen["booking_id"].alias("next_booking_id"),
        chosen["at"].alias("next_booked_at"),
    )


def cancelled_bookings(meetings: DataFrame) -> DataFrame:
    """``booking_id`` of the bookings that have an invitee and whose invitees have all cancelled.

    A large webinar's documents are reduced to one row per invitee before the
    shuffle, and its invitees to one row per task after it.
    """
    invited = meetings.where("booking_id is not null and meeting_id is not null")
    invitees = invited.groupBy("booking_id", "meeting_id").agg(F.max("cancels").alias("cancelled"))
    return invitees.groupBy("booking_id").agg(F.min("cancelled").alias("all")).where("all").select("booking_id")


def cancellation_rate(meetings: DataFrame) -> DataFrame:
    """Share of fully cancelled bookings per channel and Monday-to-Sunday week of the meeting.

    A booking seen in two weeks or channels counts in each.  ``meetings`` is
    read twice, so pass a written table.
    """
    booked = meetings.where("channel is not null and start_ts is not null and booking_id is not null")
    booked = booked.select("channel", week_start(F.col("start_ts")).alias("week_start"), "booking_id").distinct()
    cancelled = cancelled_bookings(meetings).withColumn("cancelled", F.lit(1))
    counts = booked.join(cancelled, "booking_id", "left").groupBy("channel", "week_start").agg(
        F.count(F.lit(1)).alias("bookings"), F.count("cancelled").alias("cancelled_bookings")
    )
    return counts.withColumn("cancellation_rate", safe_ratio(F.col("cancelled_bookings"), F.col("bookings")))
