WITH RECURSIVE traces AS (
    SELECT customer_id,
           'email ' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS trace
    FROM stored_customers
    UNION
    SELECT customer_id, 'session ' || session_id FROM stored_events SEMI JOIN stored_customers USING (customer_id)
),
links AS (SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM traces a JOIN traces b USING (trace)),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM stored_customers
    UNION
    SELECT there, other FROM reached JOIN links ON here = customer_id WHERE other < there
)
SELECT customer_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached
GROUP BY customer_id
