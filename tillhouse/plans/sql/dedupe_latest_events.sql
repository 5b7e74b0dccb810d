SELECT l.* EXCLUDE (broken), coalesce(versions, 1) AS versions
FROM latest_events l LEFT JOIN (SELECT event_id, count(*) AS versions FROM typed_events GROUP BY ALL) USING (event_id)
