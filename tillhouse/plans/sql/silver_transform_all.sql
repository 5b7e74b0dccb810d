SELECT e.entity,
       (SELECT count(*) FROM bronze_records b WHERE b.entity = e.entity) AS input_rows,
       count(broken) AS total_rows,
       count(*) FILTER (broken = []) AS accepted_rows,
       count(*) FILTER (broken <> []) AS rejected_rows,
       coalesce(sum(len(broken)), 0)::BIGINT AS rule_hits,
       max(updated_at) FILTER (broken = []) AS bookmark
FROM entities e LEFT JOIN all_bronze_latest USING (entity)
GROUP BY e.entity
