"""What new bookings and new people cost per channel, and how spend figures were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.numeric import safe_ratio
from bookingscope.operators.invitees import person

TRAILING_DAYS = 7

# Snapshots still revise the days of this many days before their date.
PROVISIONAL_DAYS = 3

_MONEY = "decimal(28,2)"


def new_bookings_per_day(events: DataFrame) -> DataFrame:
    """Bookings per channel and the first day on which the channel has a document of them."""
    known = events.where("channel is not null and booking_id is not null and created_day is not null")
    first = known.groupBy("channel", "booking_id").agg(F.min("created_day").alias("day"))
    return first.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("new_bookings"))


def trailing_cost_per_booking(events: DataFrame, spend: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Spend, new bookings and their ratio over the last ``days`` calendar days of each channel and day.

    A channel has a row for each day with a spend record or a new booking.
    ``spend`` is one snapshot (``spend_date``, ``spend_channel``, ``spend``);
    each of its records counts once.  Days without a row add nothing.
    """
    spent = spend.where("spend_channel is not null and spend_date is not null")
    spent = spent.groupBy(F.col("spend_channel").alias("channel"), F.col("spend_date").alias("day")).agg(F.sum("spend").alias("spend"))
    daily = new_bookings_per_day(events).join(spent, ["channel", "day"], "full").select(
        "channel",
        "day",
        F.coalesce("spend", F.lit(0)).cast(_MONEY).alias("spend"),
        F.coalesce("new_bookings", F.lit(0)).cast("long").alias("new_bookings"),
    )
    trailing = Window.partitionBy("channel").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    sums = daily.withColumns(
        {
            f"spend_{days}d": F.sum("spend").over(trailing).cast(_MONEY),
            f"new_bookings_{days}d": F.sum("new_bookings").over(trailing),
        }
    )
    return sums.withColumn(f"cost_per_booking_{days}d", safe_ratio(F.col(f"spend_{days}d"), F.col(f"new_bookings_{days}d")))


def first_touch_attribution(meetings: DataFrame, spend: DataFrame) -> DataFrame:
    """People per channel that first brought them, their bookings, and the channel's spend per person.

    A person is an email address without regard to case and surrounding white
    space.  The first channel is that of their earliest document with a channel
    and a readable creation time; ties go to the channel first in byte order.
    Documents are reduced to one row per person and booking before the shuffle.
    """
    touch = F.when(F.col("channel").isNotNull() & F.col("created_ts").isNotNull(), F.struct("created_ts", "channel"))
    known = meetings.select(person(F.col("email")).alias("person"), "booking_id", touch.alias("touch")).where("person != ''")
    booked = known.groupBy("person", "booking_id").agg(F.min("touch").alias("touch"))
    people = booked.groupBy("person").agg(F.min("touch").alias("touch"), F.count("booking_id").alias("bookings"))
    counts = people.where("touch is not null").groupBy(F.col("touch.channel").alias("first_channel")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("bookings") > 1).alias("repeat_people"),
        F.sum("bookings").alias("bookings"),
    )
    spent = spend.groupBy(F.col("spend_channel").alias("first_channel")).agg(F.sum("spend").alias("spent"))
    found = counts.join(spent, "first_channel", "left").withColumn("total_spend", F.coalesce("spent", F.lit(0)).cast(_MONEY))
    return found.drop("spent").withColumn("cost_per_person", safe_ratio(F.col("total_spend"), F.col("people")))


def snapshot_revisions(snapshots: DataFrame, provisional_days: int = PROVISIONAL_DAYS) -> DataFrame:
    """How each snapshot changed the days that were still provisional in the one before it.

    All records of a channel and day are added up first, repeated ones
    included.  A day has a row if either snapshot has a record of it, and
    ``change`` is null if either has no amount.
    """
    dates = snapshots.select("snapshot_date").distinct()
    # One row per snapshot, so the window needs no key.
    order = Window.orderBy("snapshot_date")
    pairs = dates.withColumn("previous_snapshot_date", F.lag("snapshot_date").over(order)).where("previous_snapshot_date is not null")
    daily = snapshots.where("channel is not null and date is not null").groupBy("snapshot_date", "channel", "date")
    daily = daily.agg(F.sum("spend").cast(_MONEY).alias("spend"))

    def provisional(rows: DataFrame) -> DataFrame:
        age = F.date_diff("previous_snapshot_date", "date")
        return rows.where((age >= 1) & (age <= provisional_days))

    now = provisional(daily.join(pairs, "snapshot_date"))
    before = daily.select(F.col("snapshot_date").alias("previous_snapshot_date"), "channel", "date", F.col("spend").alias("previous_spend"))
    before = provisional(before.join(pairs, "previous_snapshot_date"))
    both = now.join(before, ["snapshot_date", "previous_snapshot_date", "channel", "date"], "full")
    change = (F.col("spend") - F.col("previous_spend")).cast(_MONEY).alias("change")
    return both.select("channel", "date", "snapshot_date", "previous_snapshot_date", "previous_spend", "spend", change)
