WITH good AS (SELECT * FROM all_on_time WHERE broken = []),
new AS (SELECT * FROM good ANTI JOIN all_stored USING (entity, record_key))
SELECT entity,
       (SELECT count(*) FROM all_timed WHERE entity = e.entity) AS input_rows,
       (SELECT count(*) FROM all_timed WHERE entity = e.entity AND late) AS late_rows,
       (SELECT count(*) FROM good WHERE entity = e.entity) AS accepted_rows,
       (SELECT count(*) FROM all_on_time WHERE entity = e.entity AND broken <> []) AS rejected_rows,
       (SELECT count(*) FROM new WHERE entity = e.entity) AS inserted_rows,
       (SELECT count(*) FROM (FROM all_stored UNION ALL BY NAME FROM new) WHERE entity = e.entity) AS silver_rows,
       (SELECT max(updated_at) FROM (FROM all_stored UNION ALL BY NAME FROM good) WHERE entity = e.entity) AS bookmark
FROM entities e
