"""Reference SQL for DuckDB of the reports on players and teams."""

from __future__ import annotations

from scorewright.plans.reference_sql import LINES_CTE

_EVENTS = f"WITH {LINES_CTE},\nev AS (SELECT * FROM lines_parsed WHERE valid)"
_SEASON = f"""{_EVENTS},
season AS (SELECT *, CAST(event_time AS DATE) AS d FROM ev WHERE event_time >= '2025-06-02' AND event_time < '2025-06-16')"""

USER_SESSIONS_SQL = f"""{_EVENTS},
paused AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time) >= INTERVAL 30 MINUTE, true) AS starts
  FROM ev),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY "user" ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM paused)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CAST(sum(score) AS BIGINT) AS total_score
FROM numbered GROUP BY "user", session"""

USER_RETENTION_SQL = f"""{_SEASON},
active AS (SELECT DISTINCT "user", d FROM season),
firsts AS (SELECT "user", min(d) AS first_day FROM active GROUP BY 1),
cohorts AS (SELECT first_day, count(*) AS new_users FROM firsts GROUP BY 1),
later AS (SELECT *, unnest(range(0, 14 - (first_day - DATE '2025-06-02'))) AS days_later FROM cohorts)
SELECT l.first_day, CAST(l.days_later AS INT) AS days_later, l.new_users,
       (SELECT count(*) FROM firsts f JOIN active a USING ("user") WHERE f.first_day = l.first_day AND a.d = l.first_day + CAST(l.days_later AS INT)) AS active_users
FROM later l"""

TEAM_STANDINGS_DAILY_SQL = f"""{_SEASON},
days AS (SELECT DATE '2025-06-02' + CAST(i AS INT) AS day FROM range(0, 14) t(i)),
totals AS (
  SELECT day, team, CAST(sum(score) AS BIGINT) AS total_score FROM days JOIN season ON d <= day GROUP BY day, team),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY total_score DESC) AS INT) AS rank FROM totals)
SELECT r.day, r.team, r.total_score, r.rank, p.rank - r.rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.team = r.team AND p.day = r.day - 1"""

PLAYER_PROFILES_SQL = f"""{_SEASON},
totals AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM season GROUP BY 1),
teams AS (
  SELECT "user", team, row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, team) AS place FROM season GROUP BY "user", team),
days AS (SELECT DISTINCT "user", d FROM season),
runs AS (SELECT "user", count(*) AS n FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY "user" ORDER BY d) AS INT) AS run FROM days) GROUP BY "user", run),
streaks AS (SELECT "user", CAST(sum(n) AS INT) AS active_days, CAST(max(n) AS INT) AS longest_streak FROM runs GROUP BY "user")
SELECT "user", total_score, rank() OVER (ORDER BY total_score DESC) AS rank, team,
       rank() OVER (PARTITION BY team ORDER BY total_score DESC) AS team_rank, active_days, longest_streak
FROM totals JOIN teams USING ("user") JOIN streaks USING ("user") WHERE place = 1"""
