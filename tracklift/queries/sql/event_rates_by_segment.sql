WITH segments AS (
    SELECT k.genre, CASE t WHEN 1 THEN 'treated' WHEN 0 THEN 'control' ELSE 'unassigned' END AS arm,
           count(DISTINCT track_id) AS track_count,
           count(DISTINCT event_id) FILTER (event_type = 'stream') AS streams,
           count(DISTINCT event_id) FILTER (event_type = 'like') AS likes,
           count(DISTINCT event_id) FILTER (event_type = 'save') AS saves,
           count(DISTINCT event_id) FILTER (event_type = 'share') AS shares,
           count(DISTINCT event_id) FILTER (event_type = 'skip') AS skips
    FROM listening_events
    JOIN tracks k USING (track_id)
    LEFT JOIN campaigns USING (track_id)
    WHERE event_type IN ('stream', 'like', 'save', 'share', 'skip')
    GROUP BY ALL
)
SELECT *, (streams + 5 * saves + 2 * likes + 8 * shares)::DOUBLE AS engagement_index,
       if(streams > 0, saves / streams, 0) AS save_rate,
       if(streams > 0, shares / streams, 0) AS share_rate,
       if(streams > 0, skips / streams, 0) AS skip_rate
FROM segments
