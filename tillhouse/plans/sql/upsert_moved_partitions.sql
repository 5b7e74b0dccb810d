WITH moves AS (
    SELECT timezone('UTC', s.order_ts)::DATE AS old_date, timezone('UTC', u.order_ts)::DATE AS new_date,
           batch_date IS NOT NULL AS written
    FROM upserted_orders u LEFT JOIN stored_orders s USING (order_id)
)
SELECT order_date,
       count(*) FILTER (old_date = order_date) AS rows_before,
       count(*) FILTER (new_date = order_date) AS rows_after,
       count(*) FILTER (old_date IS NULL) AS inserted,
       count(*) FILTER (old_date <> order_date) AS moved_in,
       count(*) FILTER (new_date <> order_date) AS moved_out,
       bool_or(written) AS touched
FROM (SELECT *, unnest(list_distinct([old_date, new_date])) AS order_date FROM moves)
GROUP BY order_date
