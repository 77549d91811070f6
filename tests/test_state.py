import os

import pytest

from scorewright.operators import panes as P
from scorewright.plans import quality


def test_expired_windows_are_pruned_without_on_time_events(spark):
    rows = "('late only', timestamp'2025-06-02 10:00', false), ('open', timestamp'2025-06-09 10:00', false)"
    state = spark.sql(f"SELECT * FROM VALUES {rows} AS t(team, window_end, on_time_done)")
    clock = spark.sql("SELECT timestamp'2025-06-09 09:00' AS c").first().c
    from pyspark.sql import functions as F

    assert [r.team for r in P.prune_team_state(state, F.lit(clock), 120).collect()] == ["open"]


def test_lead_of_a_far_future_event_is_exact(spark, scratch):
    publish, event = "timestamp'2025-06-02 10:00:00.000001'", 253402300799999
    spark.sql(f"SELECT 1L AS message_id, {publish} AS publish_time, 'u,t,1,{event}' AS data").write.parquet(f"{scratch}/score_messages.parquet")
    lead = quality.clock_skewed_messages(spark, scratch).first().lead_ms
    assert lead == (event * 1000 - 1748858400000001) // 1000
