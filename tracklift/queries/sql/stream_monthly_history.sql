SELECT track_id, strftime(event_ts, '%Y-%m') AS month,
       (year(event_ts) - 2026) * 12 + month(event_ts) - 1 AS month_index,
       count(*) FILTER (event_type = 'stream') AS streams, count(*) FILTER (event_type = 'like') AS likes,
       count(*) FILTER (event_type = 'save') AS saves, count(*) FILTER (event_type = 'share') AS shares,
       count(*) FILTER (event_type = 'skip') AS skips,
       avg(if(isnan(completion), NULL, completion)) FILTER (event_type = 'stream') AS completion_rate
FROM (SELECT DISTINCT ON (event_id) * FROM listening_events)
WHERE track_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('stream', 'like', 'save', 'share', 'skip')
GROUP BY ALL
