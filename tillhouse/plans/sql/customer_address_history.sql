WITH versions AS (
    SELECT * FROM (FROM stored_customers UNION ALL BY NAME FROM valid_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
        ORDER BY batch_date DESC, email DESC, full_name DESC, city DESC, state DESC, created_at DESC) = 1
),
moves AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
         OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT customer_id, (row_number() OVER periods)::INTEGER AS version_no, city, state, updated_at AS valid_from,
       lead(updated_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW periods AS (PARTITION BY customer_id ORDER BY updated_at)
