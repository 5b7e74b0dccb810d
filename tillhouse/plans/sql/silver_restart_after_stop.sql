WITH records AS (
    SELECT *, CASE WHEN batch_date < '2025-05-06' THEN 1 WHEN batch_date < '2025-05-11' THEN 2 ELSE 3 END AS run_no,
           row_number() OVER (ORDER BY updated_at DESC, batch_date DESC, order_id DESC, transaction_ts DESC,
                              payment_method DESC, payment_status DESC, amount DESC, currency DESC) AS recency
    FROM typed_transactions
),
-- Skipping late records never changes a run's newest accepted one, if that moves the bookmark at all.
unskipped AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY run_no, transaction_id ORDER BY recency) = 1
),
newest AS (
    SELECT * FROM records r
    WHERE (updated_at < (SELECT max(updated_at) FROM unskipped WHERE broken = [] AND run_no < r.run_no)) IS NOT TRUE
    QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY run_no, transaction_id ORDER BY recency) = 1
),
runs(run_no) AS (VALUES (1), (2), (3)),
silver AS (
    SELECT r.run_no, amount, updated_at FROM runs r JOIN newest j ON j.run_no <= r.run_no AND broken = []
    QUALIFY row_number() OVER (PARTITION BY r.run_no, transaction_id ORDER BY updated_at DESC, j.run_no DESC) = 1
)
SELECT run_no,
       (SELECT count(*) FROM newest WHERE run_no = r.run_no AND broken = []) AS accepted_rows,
       (SELECT count(*) FROM newest WHERE run_no = r.run_no AND broken <> []) AS rejected_rows,
       (SELECT coalesce(sum(len(broken)), 0)::BIGINT FROM newest WHERE run_no = r.run_no) AS quarantine_rows,
       (SELECT count(*) FROM silver WHERE run_no = r.run_no) AS silver_rows,
       (SELECT coalesce(sum(amount), 0) FROM silver WHERE run_no = r.run_no) AS silver_amount,
       (SELECT max(updated_at) FROM silver WHERE run_no = r.run_no) AS bookmark
FROM runs r
