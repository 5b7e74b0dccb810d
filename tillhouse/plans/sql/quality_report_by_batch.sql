SELECT entity, batch_date, input_rows, count(*) AS total_rows, count(*) FILTER (broken = []) AS accepted_rows,
       count(*) FILTER (broken <> []) AS rejected_rows, sum(len(broken))::BIGINT AS rule_hits,
       rejected_rows / total_rows AS rejected_share
FROM all_batch_latest
JOIN (SELECT entity, batch_date, count(*) AS input_rows FROM all_raw GROUP BY ALL) USING (entity, batch_date)
GROUP BY entity, batch_date, input_rows
