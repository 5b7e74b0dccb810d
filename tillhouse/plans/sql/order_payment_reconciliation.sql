WITH sums AS (
    SELECT order_id,
           any_value(CASE WHEN order_status = 'cancelled' OR net < 0 THEN 0 ELSE net END)::DECIMAL(38,2) AS amount_due,
           coalesce(sum(amount) FILTER (payment_status = 'captured'), 0) AS captured,
           coalesce(sum(amount) FILTER (payment_status = 'refunded'), 0) AS refunded,
           count(transaction_id) AS transactions
    FROM order_facts FULL JOIN stored_transactions USING (order_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN amount_due IS NULL THEN 'no_order' WHEN captured = amount_due THEN 'settled'
               WHEN captured > amount_due THEN 'overpaid' WHEN captured = 0 THEN 'unpaid'
               ELSE 'underpaid' END AS outcome
FROM sums
