"""Reference SQL for DuckDB over the input tables (registered as views by their names).

Each constant states, in plain SQL, what one query returns; the tests run it in DuckDB
and compare with the Spark query. The event-line parse is spelled out once as CTEs
(``lines_parsed``, ``messages_parsed``) with DuckDB's own regex engine and casts.
"""

from __future__ import annotations

from scorewright.functions.parsing import ASCII_DIGITS, UNICODE_DIGITS, WHITE_SPACE

_FIELD = r'(?:"(?:[^"]|"")*"[^,]*|[^,"][^,]*|)'


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _field(src: str, n: int) -> str:
    raw = f"regexp_extract({src}, {_q(f'^(?:{_FIELD},){{{n}}}({_FIELD})')}, 1)"
    inner = f"""regexp_extract({raw}, {_q('^"((?:[^"]|"")*)"')}, 1)"""
    tail = f"""regexp_extract({raw}, {_q('^"(?:[^"]|"")*"(.*)$')}, 1)"""
    return f"""CASE WHEN starts_with({raw}, '"') THEN replace({inner}, '""', '"') || {tail} ELSE {raw} END"""


def _integer(field: str) -> str:
    text = f"trim(translate({field}, {_q(UNICODE_DIGITS)}, {_q(ASCII_DIGITS)}), {_q(WHITE_SPACE)})"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(_[0-9]+)*') "
        f"THEN TRY_CAST(replace({text}, '_', '') AS BIGINT) END"
    )


def _parsed_cte(name: str, table: str, column: str, keep: str) -> str:
    ok = f"regexp_full_match({column}, {_q(f'(?:{_FIELD},){{3}}{_FIELD}(?:,{_FIELD})*')})"
    return f"""{name}_fields AS MATERIALIZED (
  SELECT {keep}, {column},
         {ok} AS well_formed,
         {_field(column, 0)} AS f_user,
         {_field(column, 1)} AS f_team,
         {_integer(_field(column, 2))} AS f_score,
         {_integer(_field(column, 3))} AS f_ms
  FROM {table}),
{name} AS MATERIALIZED (
  SELECT {keep}, {column},
         coalesce(well_formed AND f_score IS NOT NULL AND f_ms BETWEEN -62135596800000 AND 253402300799999, false)
           AS valid,
         f_user AS "user", f_team AS team, f_score AS score,
         CASE WHEN f_ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(f_ms * 1000) END
           AS event_time
  FROM {name}_fields)"""


LINES_CTE = _parsed_cte("lines_parsed", "score_lines", "line", "path, line_no")
MESSAGES_CTE = _parsed_cte("messages_parsed", "score_messages", "data", "message_id, publish_time")
_LINES = "WITH " + LINES_CTE + ",\nev AS (SELECT * FROM lines_parsed WHERE valid)\n"
_MESSAGES = "WITH " + MESSAGES_CTE + ",\nev AS (SELECT * FROM messages_parsed WHERE valid)\n"


def _label(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S.000')"


def _bucket(ts: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {ts}, TIMESTAMP '1970-01-01')"


PARSE_SCORE_LINES_SQL = _LINES + 'SELECT path, line_no, "user", team, score, event_time FROM ev'

PARSE_REJECTS_SQL = _LINES + "SELECT path, line_no, line FROM lines_parsed WHERE NOT valid"

PARSE_ERROR_COUNT_SQL = _LINES + "SELECT CAST(count(*) AS BIGINT) AS parse_errors FROM lines_parsed WHERE NOT valid"

PARSE_SCORE_MESSAGES_SQL = (
    _MESSAGES
    + "SELECT message_id, CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time, "
    + '"user", team, score, event_time FROM ev'
)

MESSAGE_PARSE_ERROR_COUNT_SQL = (
    _MESSAGES + "SELECT CAST(count(*) AS BIGINT) AS parse_errors FROM messages_parsed WHERE NOT valid"
)

MESSAGE_REJECT_RATE_HOURLY_SQL = (
    _MESSAGES
    + "SELECT date_trunc('hour', CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour_start, "
    + "CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS rejected "
    + "FROM messages_parsed GROUP BY 1"
)

FILE_PARSE_SUMMARY_SQL = (
    "WITH "
    + LINES_CTE
    + """
SELECT f.path, CAST(f.landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at,
       CAST(count(p.path) AS BIGINT) AS lines,
       CAST(count(p.path) FILTER (WHERE p.valid) AS BIGINT) AS valid_lines,
       CAST(count(p.path) FILTER (WHERE NOT p.valid) AS BIGINT) AS rejected_lines
FROM score_files f LEFT JOIN lines_parsed p ON p.path = f.path
GROUP BY f.path, f.landed_at"""
)

USER_TOTALS_SQL = _LINES + 'SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY "user"'

TEAM_TOTALS_SQL = _LINES + "SELECT team, CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY team"

USER_TEAM_TOTALS_SQL = (
    _LINES
    + 'SELECT "user", team, CAST(count(*) AS BIGINT) AS events, CAST(sum(score) AS BIGINT) AS total_score '
    + 'FROM ev GROUP BY "user", team'
)

TEAM_TOTALS_7MIN_SQL = (
    _LINES
    + f"SELECT team, {_bucket('event_time', 7)} AS window_start, "
    + f"{_bucket('event_time', 7)} + INTERVAL 7 MINUTE AS window_end, "
    + "CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY 1, 2, 3"
)

TEAM_DAILY_TOTALS_SQL = (
    _LINES
    + f"SELECT team, {_bucket('event_time', 1440)} AS window_start, CAST(sum(score) AS BIGINT) AS total_score "
    + "FROM ev GROUP BY 1, 2"
)

USER_HOURLY_TOTALS_SQL = (
    _LINES
    + f"SELECT \"user\", {_bucket('event_time', 60)} AS window_start, CAST(sum(score) AS BIGINT) AS total_score "
    + "FROM ev GROUP BY 1, 2"
)

MESSAGE_USER_TOTALS_SQL = _MESSAGES + 'SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY 1'

MESSAGE_TEAM_HOURLY_TOTALS_SQL = (
    _MESSAGES
    + f"SELECT team, {_label(_bucket('event_time', 60))} AS window_start, CAST(count(*) AS BIGINT) AS events, "
    + "CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY 1, 2"
)

TOP_USERS_SQL = (
    _LINES
    + """, totals AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM ev GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, "user" COLLATE "binary") AS INT) AS rank,
       "user", total_score
FROM totals ORDER BY total_score DESC, "user" COLLATE "binary" LIMIT 100"""
)


def _hourly(start: str, stop: str) -> str:
    return (
        _LINES
        + f"SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {_label(_bucket('event_time', 60))} AS window_start "
        + f"FROM ev WHERE event_time > TIMESTAMP '{start}' AND event_time < TIMESTAMP '{stop}' GROUP BY team, 3"
    )


HOURLY_TEAM_SCORE_JOB_SQL = _hourly("2025-06-04 06:30:00", "2025-06-11 18:45:00")
HOURLY_TEAM_SCORE_ALL_TIME_SQL = _hourly("1970-01-01 00:00:00", "2100-01-01 00:00:00")

TEAM_RANK_PER_HOUR_SQL = (
    "WITH hourly AS (" + HOURLY_TEAM_SCORE_ALL_TIME_SQL + ")\n"
    "SELECT window_start, team, total_score, "
    "CAST(rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS INT) AS rank FROM hourly"
)

TIME_RANGE_FILTER_SQL = (
    _LINES
    + 'SELECT path, line_no, "user", team, score, event_time FROM ev '
    + "WHERE event_time > TIMESTAMP '2025-06-04 06:30:00' AND event_time < TIMESTAMP '2025-06-11 18:45:00'"
)

USER_SCORE_DAILY_LANDED_SQL = (
    _LINES
    + """SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM ev
WHERE path IN (SELECT path FROM score_files
               WHERE landed_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00'
                 AND landed_at < TIMESTAMPTZ '2025-06-10 00:00:00+00')
GROUP BY 1"""
)

DUPLICATE_LINES_SQL = """SELECT line, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT path) AS BIGINT) AS files
FROM score_lines GROUP BY line HAVING count(*) >= 2"""

REPUBLISHED_MESSAGES_SQL = """SELECT data, CAST(count(*) AS BIGINT) AS messages,
       CAST(min(publish_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_publish,
       CAST(max(publish_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_publish
FROM score_messages GROUP BY data HAVING count(*) >= 2"""

TEAM_TABLE_DUPLICATES_SQL = """SELECT team, window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT total_score) AS BIGINT) AS distinct_totals
FROM team_score_history GROUP BY team, window_start HAVING count(*) >= 2"""

ACTIVE_USERS_PER_TEAM_DAY_SQL = (
    _LINES
    + 'SELECT team, CAST(event_time AS DATE) AS day, CAST(count(DISTINCT "user") AS BIGINT) AS users, '
    + "CAST(count(*) AS BIGINT) AS events FROM ev GROUP BY 1, 2"
)

CLOCK_SKEWED_MESSAGES_SQL = (
    _MESSAGES
    + """, typed AS (SELECT *, CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS pub FROM ev)
SELECT message_id, "user", event_time, pub AS publish_time,
       CAST((epoch_us(event_time) - epoch_us(pub)) // 1000 AS BIGINT) AS lead_ms
FROM typed WHERE event_time > pub"""
)

USER_PANES_BATCH_SQL = (
    _LINES
    + """, running AS (
  SELECT "user", row_number() OVER w AS n, sum(score) OVER w AS total
  FROM ev WINDOW w AS (PARTITION BY "user" ORDER BY event_time, score ROWS UNBOUNDED PRECEDING))
SELECT "user", CAST(n // 10 - 1 AS BIGINT) AS pane_index, CAST(total AS BIGINT) AS total_score
FROM running WHERE n % 10 = 0"""
)

STREAM_USER_SCORE_CHANGELOG_SQL = (
    _MESSAGES
    + """SELECT "user", CAST(row_number() OVER w - 1 AS BIGINT) AS pane_index, CAST(sum(score) OVER w AS BIGINT) AS total_score
FROM ev WINDOW w AS (PARTITION BY "user" ORDER BY publish_time, event_time, score ROWS UNBOUNDED PRECEDING)"""
)

RETRY_COPIES_SQL = (
    "WITH "
    + LINES_CTE
    + """,
retries AS (
  SELECT path, regexp_replace(path, '-retry\\.csv$', '.csv') AS original_path, landed_at AS retry_landed_at
  FROM score_files WHERE ends_with(path, '-retry.csv')),
copy AS (
  SELECT r.path, count(p.path) AS lines,
         count(o.line) FILTER (WHERE o.line = p.line) AS matching_lines,
         sum(p.score) FILTER (WHERE p.valid) AS repeated_score
  FROM retries r JOIN lines_parsed p ON p.path = r.path
  LEFT JOIN score_lines o ON o.path = r.original_path AND o.line_no = p.line_no
  GROUP BY r.path)
SELECT r.path, r.original_path,
       CAST(f.landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS original_landed_at,
       CAST(r.retry_landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS retry_landed_at,
       CAST((SELECT count(*) FROM score_lines s WHERE s.path = r.original_path) AS BIGINT) AS original_lines,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(c.matching_lines, 0) AS BIGINT) AS matching_lines,
       CAST(coalesce(c.repeated_score, 0) AS BIGINT) AS repeated_score
FROM retries r LEFT JOIN score_files f ON f.path = r.original_path
LEFT JOIN copy c ON c.path = r.path"""
)

EVENTS_WITHOUT_RETRIES_SQL = (
    "WITH "
    + LINES_CTE
    + r""",
landings AS (
  SELECT regexp_replace(path, '(-retry)+\.csv$', '.csv') AS file, path, line, count(*) AS n,
         any_value("user") AS "user", any_value(team) AS team, any_value(score) AS score, any_value(event_time) AS event_time
  FROM lines_parsed WHERE valid GROUP BY ALL),
most AS (SELECT file, line, max(n) AS n, any_value("user") AS "user", any_value(team) AS team, any_value(score) AS score, any_value(event_time) AS event_time
  FROM landings GROUP BY file, line)
SELECT file, "user", team, score, event_time FROM (SELECT *, unnest(range(n)) AS copy FROM most)"""
)

TEAM_TABLE_MERGE_SQL = f"""WITH history AS (SELECT DISTINCT team, total_score, window_start FROM team_score_history),
unclear AS (SELECT team, window_start FROM history GROUP BY ALL HAVING count(*) > 1)
SELECT team, CAST(sum(total_score) AS BIGINT) AS total_score, window_start
FROM (SELECT * FROM history UNION ALL SELECT team, total_score, window_start FROM ({HOURLY_TEAM_SCORE_ALL_TIME_SQL}))
WHERE (team, window_start) NOT IN (SELECT (team, window_start) FROM unclear)
GROUP BY team, window_start"""
