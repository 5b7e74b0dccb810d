SELECT customer_id, email, full_name, city, state, created_at, updated_at,
       CASE WHEN batch_date IS NULL THEN 'kept'
            WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM upserted_customers
