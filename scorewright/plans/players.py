"""How people play: sessions, returning players, profiles and the season table of teams.

A season is a range of whole UTC days. Events stamped in the wrong unit or by a wrong clock fall
outside it and are left out. What a player did on which day is kept as a bitmap, one bit for each
day, so that retention, active days and streaks all follow from one number per player.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators.ranking import with_rank
from scorewright.operators.sessions import sessions
from scorewright.plans.inputs import line_events
from scorewright.session import materialize, work_dir


@dataclass(frozen=True)
class Season:
    """UTC days from ``first`` to ``last``, both included; at most 63, the bits of a bitmap."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if not 0 < self.days < 64:
            raise ValueError("a season has 1 to 63 days")

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def events(self, events: DataFrame) -> DataFrame:
        """The season's events with ``day``, counted from 0."""
        start, stop = F.lit(self.first).cast("timestamp"), F.lit(self.last + dt.timedelta(1)).cast("timestamp")
        kept = events.filter((F.col("event_time") >= start) & (F.col("event_time") < stop))
        return kept.withColumn("day", F.date_diff(F.to_date("event_time"), F.lit(self.first)))

    def date(self, day: Column) -> Column:
        return F.date_add(F.lit(self.first), day)


JUNE = Season(dt.date(2025, 6, 2), dt.date(2025, 6, 15))


def active_days() -> Column:
    """The bitmap of all days of a group of events."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("day")))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's play sessions over all teams; a pause of 30 minutes ends one."""
    return sessions(line_events(spark, folder, ()), ["user"])


def user_retention(spark: SparkSession, folder: str, season: Season = JUNE) -> DataFrame:
    """Of the users first seen on a day, how many are active 0, 1, 2 ... days later.

    Users are counted by bitmap before days are listed, so the number of rows from there on depends
    on the patterns of play and not on the number of users.
    """
    users = season.events(line_events(spark, folder, ())).groupBy("user").agg(F.min("day").alias("first"), active_days().alias("days"))
    patterns = users.groupBy("first", "days").agg(F.count(F.lit(1)).alias("users"))
    later = patterns.select("*", F.explode(F.sequence(F.lit(0), season.days - 1 - F.col("first"))).alias("days_later"))
    active = F.call_function("bit_get", F.col("days"), F.col("first") + F.col("days_later")).cast("bigint")
    return later.groupBy(season.date(F.col("first")).alias("first_day"), "days_later").agg(
        F.sum("users").alias("new_users"), F.sum(F.col("users") * active).alias("active_users")
    )


def team_standings_daily(spark: SparkSession, folder: str, season: Season = JUNE) -> DataFrame:
    """After each day, every team's total so far, its rank and how many places it gained.

    A team is in the table from its first event on, on days without events too.
    """
    daily = season.events(line_events(spark, folder, ())).groupBy("team", "day").agg(F.sum("score").alias("score"))
    by_day = Window.partitionBy("team").orderBy("day")
    # Each total stands until the day before the team's next one.
    until = F.coalesce(F.lead("day").over(by_day), F.lit(season.days)) - 1
    totals = daily.select("team", F.sum("score").over(by_day).alias("total_score"), "day", until.alias("until"))
    standing = totals.select("team", "total_score", F.explode(F.sequence("day", "until")).alias("day"))
    ranked = standing.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("total_score").desc())))
    return ranked.select(
        season.date(F.col("day")).alias("day"),
        "team",
        "total_score",
        "rank",
        (F.lag("rank").over(by_day) - F.col("rank")).alias("places_gained"),
    )


def player_profiles(events: DataFrame, season: Season = JUNE) -> DataFrame:
    """One row per player: total, rank among all and among players of the same team, active days and
    longest run of days. A player's team is the one with most of the player's events; of equal ones,
    the first by name."""
    by_team = season.events(events).groupBy("user", "team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total_score"), active_days().alias("days")
    )
    players = by_team.groupBy("user").agg(
        F.sum("total_score").alias("total_score"),
        F.min_by("team", F.struct(-F.col("n"), F.col("team"))).alias("team"),
        F.bit_or("days").alias("days"),
    )
    ranked = with_rank(with_rank(players, "total_score", "rank"), "total_score", "team_rank", ["team"])
    streaks = F.transform(F.split(F.bin("days"), "0+"), F.length)
    return ranked.select(
        "user",
        "total_score",
        "rank",
        "team",
        "team_rank",
        F.bit_count("days").cast("int").alias("active_days"),
        F.array_max(streaks).alias("longest_streak"),
    )


def player_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile table of the season and return it."""
    table = work_dir(spark, "player_profiles")
    player_profiles(line_events(spark, folder, ())).write.parquet(table)
    return spark.read.parquet(table)


HABIT_DAYS = 6


def _habits(daily: DataFrame, today: int) -> DataFrame:
    """What is known of each player at the start of day ``today``: on which of the last days they
    played, and how much."""
    ago = F.lit(today) - F.col("day")
    played = [F.max((ago == k).cast("double")).alias(f"ago_{k}") for k in range(1, HABIT_DAYS + 1)]
    recent = F.sum(F.when(ago <= HABIT_DAYS, F.col("events")).otherwise(0))
    return daily.filter(F.col("day") < today).groupBy("user").agg(*played, F.log1p(recent).alias("events"))


def returning_players(events: DataFrame, today: dt.date, ahead: int = 4, season: Season = JUNE) -> DataFrame:
    """For each player of the season before ``today``, the probability of an event in the next ``ahead``
    days: user and return_probability.

    A logistic regression learns from the same question asked ``ahead`` days earlier, whose answer is
    known today. No later event is used.
    """
    now = (today - season.first).days
    known = season.events(events).filter(F.col("day") < now)
    daily = materialize(known.groupBy("user", "day").agg(F.count(F.lit(1)).alias("events")))
    came = daily.filter(F.col("day") >= now - ahead).select("user", F.lit(1.0).alias("came")).distinct()
    lessons = materialize(_habits(daily, now - ahead).join(came, "user", "left").fillna(0.0, "came"))
    players = _habits(daily, now)
    if lessons.isEmpty():
        return players.select("user", F.lit(0.5).alias("return_probability"))
    habits = [name for name in players.columns if name != "user"]
    learner = LogisticRegression(featuresCol="habits", labelCol="came", regParam=0.001)
    model = learner.fit(VectorAssembler(inputCols=habits, outputCol="habits").transform(lessons))
    score = sum((F.col(name) * float(weight) for name, weight in zip(habits, model.coefficients, strict=True)), F.lit(model.intercept))
    return players.select("user", (1 / (1 + F.exp(-score))).alias("return_probability"))


def returning_players_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which players of the first ten days of June's season will come back in the next four."""
    return returning_players(line_events(spark, folder, ()), dt.date(2025, 6, 12))
