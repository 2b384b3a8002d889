"""bookingscope: booking and ad-attribution analytics on Spark.

Scheduling webhooks are landed as JSON documents, attributed to an ad
channel, joined to daily ad spend and summarised into the reports a
marketing team reads: daily and cumulative bookings, cost per booking, a
channel leaderboard, demand by weekday and hour, and weekly meeting load per
host.  Every step is a DataFrame transformation, so the same code runs in
batch and in Structured Streaming.
"""

__version__ = "0.1.0"
