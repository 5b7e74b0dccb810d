WITH outcomes AS (
    SELECT entity, source_system, ingestion_date, unnest(if(broken = [], ['valid'], broken)) AS outcome
    FROM (FROM parsed_customers UNION ALL BY NAME FROM parsed_products UNION ALL BY NAME FROM parsed_orders
          UNION ALL BY NAME FROM parsed_transactions UNION ALL BY NAME FROM parsed_events)
)
SELECT *, count(*) AS records FROM outcomes GROUP BY ALL
