WITH texts AS (
    SELECT *, trim(regexp_replace(replace(json_extract_string(object, '$.amount'), 'R$', ''), ',(\d\d *)$', '.\1'), ' ')
                  AS amount_text
    FROM bronze_latest_transactions
),
repaired AS (
    SELECT transaction_id, order_id, transaction_ts, payment_method, payment_status,
           if(regexp_full_match(amount_text, '[+-]?\d+(\.\d+)?'), try_cast(amount_text AS DECIMAL(12,2)), NULL)
               AS amount,
           upper(currency) AS currency, updated_at, broken <> [] AS released
    FROM texts
)
SELECT * FROM repaired
WHERE transaction_id IS NOT NULL AND order_id IS NOT NULL AND transaction_ts IS NOT NULL AND updated_at IS NOT NULL
  AND amount > 0 AND currency = 'BRL'
