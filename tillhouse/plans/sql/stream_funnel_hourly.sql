SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start, event_type, device_type,
       count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS sessions
FROM valid_events
GROUP BY ALL
