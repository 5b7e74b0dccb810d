SELECT nullif(trim(COLUMNS(* EXCLUDE (batch_date)), ' '), ''), batch_date,
       len([text FOR text IN [r.customer_id, r.email, r.full_name, r.city, r.state, r.created_at, r.updated_at]
            IF text = '' OR text LIKE ' %' OR text LIKE '% '])::INTEGER AS changed_fields
FROM raw_customers r
