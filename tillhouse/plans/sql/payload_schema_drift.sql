SELECT entity, member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       coalesce(list_contains(fields, member.key), false) AS declared,
       count(*) AS records, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
FROM bronze_objects LEFT JOIN entities USING (entity) JOIN LATERAL json_each(object) AS member ON true
GROUP BY ALL
