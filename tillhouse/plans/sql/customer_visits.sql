WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) + INTERVAL 30 MINUTE,
                       true) AS opens
    FROM stored_events WHERE customer_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts) AS visit FROM marked)
SELECT customer_id, visit::INTEGER AS visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY ALL
