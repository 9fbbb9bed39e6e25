"""User activity and the leaderboard of the most active users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.messages import decode_json
from tallyhouse.operators.ranking import top_n_per_group

ACTIVITY_TOPIC = "activity"
ACTIVITY_SCHEMA = "user_id string, action string, timestamp timestamp_ntz"
LEADERBOARD_SIZE = 3


def decode_activity(messages: DataFrame) -> DataFrame:
    """Replace each message's JSON payload with `user_id`, `action` and `event_time` columns."""
    decoded = decode_json(messages, "payload", ACTIVITY_SCHEMA)
    return decoded.withColumnRenamed("timestamp", "event_time")


def action_counts(activity: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute `action_count` (all action types) and `first_seen` per user and `group_cols`."""
    return (
        activity.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", *group_cols)
        .agg(
            F.count("*").alias("action_count"), F.min("arrived_at").alias("first_seen")
        )
    )


def leaderboard_sort_order() -> list[Column]:
    """Return the sort order: most actions first, then earliest `first_seen`, then `user_id`."""
    return [F.desc("action_count"), F.asc("first_seen"), F.asc("user_id")]


def build_daily_leaderboards(
    activity: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the cumulative leaderboard as of the end of each day with activity.

    Counts never decrease, so any user on a leaderboard was in the top N among the users active on
    that user's latest active day. Only those daily candidates are forward-filled to later days,
    which avoids replicating rows for every other user.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    running_totals = action_counts(
        activity, F.col("arrived_at").cast("date").alias("day")
    ).withColumns(
        {
            "action_count": F.sum("action_count").over(user_window),
            "first_seen": F.min("first_seen").over(user_window),
        }
    )
    candidates = top_n_per_group(
        running_totals, ["day"], leaderboard_sort_order(), top_n
    )
    # At most `top_n` rows per day remain. Days are numbered in reverse, with the latest as 1.
    numbered = candidates.withColumn(
        "since", F.dense_rank().over(Window.orderBy(F.desc("day")))
    )
    intervals = numbered.withColumn(
        "until", F.lead("since", default=0).over(user_window) + 1
    )
    exploded = intervals.withColumn("board", F.explode(F.sequence("until", "since")))
    with_board_day = exploded.withColumn(
        "board_day", F.max("day").over(Window.partitionBy("board"))
    )
    leaderboards = top_n_per_group(
        with_board_day, ["board"], leaderboard_sort_order(), top_n
    )
    return leaderboards.select("board_day", "place", "user_id", "action_count")
