"""Reference SQL (DuckDB dialect) for the color event jobs."""

COLOR_COUNTS_SQL = "SELECT color, count(*) AS count FROM color_events GROUP BY color"

COLOR_WINDOW_TUMBLING_SQL = """
SELECT color, timezone('UTC', time_bucket(INTERVAL 10 MINUTE, event_time)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE) AS window_end,
       count(*) AS count
FROM color_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

# Every event lies in the window starting at its 5-minute bucket and in the
# one starting five minutes earlier.
COLOR_WINDOW_SLIDING_SQL = """
WITH b AS (SELECT color, time_bucket(INTERVAL 5 MINUTE, event_time) AS s FROM color_events
           WHERE event_time IS NOT NULL),
w AS (SELECT color, s AS start FROM b UNION ALL SELECT color, s - INTERVAL 5 MINUTE FROM b)
SELECT color, timezone('UTC', start) AS window_start, timezone('UTC', start + INTERVAL 10 MINUTE) AS window_end,
       count(*) AS count
FROM w GROUP BY ALL
"""

COLOR_SESSIONS_SQL = """
WITH t AS (SELECT color, event_time FROM color_events WHERE event_time IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
      FROM t WINDOW w AS (PARTITION BY color ORDER BY event_time)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY color ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT color, timezone('UTC', min(event_time)) AS session_start,
       timezone('UTC', max(event_time) + INTERVAL 5 MINUTE) AS session_end, count(*) AS count
FROM s GROUP BY color, sid
"""

COLOR_COUNTS_PER_DROP_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS drop_date, color, count(*) AS count
FROM color_events GROUP BY ALL
"""

COLOR_WINDOW_WATERMARK_SQL = """
WITH d AS (SELECT *, date_trunc('hour', timezone('UTC', ingested_at)) AS drop,
                  timezone('UTC', event_time) AS et FROM color_events),
per AS (SELECT drop, max(et) AS mx FROM d GROUP BY drop),
marks AS (SELECT drop, max(mx) OVER (ORDER BY drop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 1 HOUR AS wm FROM per),
w AS (SELECT color, time_bucket(INTERVAL 10 MINUTE, et) AS ws, wm FROM d JOIN marks USING (drop)
      WHERE et IS NOT NULL)
SELECT color, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS count
FROM w
WHERE (wm IS NULL OR ws + INTERVAL 10 MINUTE > wm)
  AND ws + INTERVAL 10 MINUTE <= (SELECT max(et) FROM d) - INTERVAL 1 HOUR
GROUP BY color, ws
"""
