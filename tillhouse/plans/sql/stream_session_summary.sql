WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts) + INTERVAL 30 MINUTE,
                       true) AS opens
    FROM valid_events
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY event_ts) AS stretch FROM marked)
SELECT session_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(DISTINCT event_id) AS events,
       count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM numbered
GROUP BY session_id, stretch
