SELECT event_ts::DATE AS event_date, genre,
       count(*) FILTER (kind = 'stream') AS streams, count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'save') AS saves, count(*) FILTER (kind = 'share') AS shares,
       count(*) FILTER (kind = 'skip') AS skips, count(*) FILTER (kind = 'late') AS late_events
FROM (SELECT DISTINCT ON (event_id) *, if(received_ts > event_ts + INTERVAL 24 HOUR, 'late', event_type) AS kind
      FROM listening_events)
JOIN tracks USING (track_id)
WHERE event_ts IS NOT NULL AND event_type IN ('stream', 'like', 'save', 'share', 'skip')
GROUP BY ALL
