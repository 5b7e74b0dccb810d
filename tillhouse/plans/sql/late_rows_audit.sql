WITH taken AS (FROM stored_orders UNION ALL BY NAME (FROM batch_latest_orders WHERE broken = [])),
known AS (FROM stored_orders UNION ALL BY NAME FROM valid_orders),
bookmarks AS (
    SELECT batch_date, (SELECT max(updated_at) FROM taken WHERE (batch_date < b.batch_date) IS NOT FALSE) AS bookmark
    FROM (SELECT DISTINCT batch_date FROM raw_orders) b
),
marked AS (
    SELECT *, broken = [] AND NOT EXISTS (
        FROM known k
        WHERE k.order_id = t.order_id AND k.updated_at >= t.updated_at AND (k.batch_date < t.batch_date) IS NOT FALSE
    ) AS is_news
    FROM typed_orders t
)
SELECT batch_date, bookmark, count(*) AS input_rows, count(*) FILTER (updated_at < bookmark) AS late_rows,
       count(*) FILTER (updated_at < bookmark AND is_news) AS unseen_rows,
       count(*) FILTER (updated_at IS NULL) AS undated_rows
FROM marked JOIN bookmarks USING (batch_date)
GROUP BY ALL
