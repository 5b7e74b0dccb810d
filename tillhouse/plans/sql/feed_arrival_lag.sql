WITH lags AS (SELECT entity, (batch_date - timezone('UTC', updated_at)::DATE)::INTEGER AS lag_days FROM all_typed)
SELECT entity, lag_days, count(*) AS records,
       (SELECT avg((lag_days <= l.lag_days)::INTEGER) FROM lags WHERE entity = l.entity) AS share_arrived
FROM lags l
GROUP BY entity, lag_days
