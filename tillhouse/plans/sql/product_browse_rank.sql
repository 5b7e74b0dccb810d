WITH RECURSIVE views AS (
    SELECT lag(product_id) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS source, product_id AS target
    FROM stored_events WHERE event_type = 'product_view' AND product_id IS NOT NULL
),
links AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM views WHERE source <> target GROUP BY source, target
),
nodes AS (
    SELECT target AS product_id, count(*) FILTER (source <> target) AS in_weight, count(*) OVER () AS n,
           target NOT IN (SELECT source FROM links) AS dead_end
    FROM views GROUP BY target
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, product_id, in_weight, n, dead_end,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN links ON source = product_id GROUP BY target
    ) ON target = product_id
    WHERE iteration < 20
)
SELECT product_id, in_weight, score FROM scores WHERE iteration = 20
