WITH parts AS (
    SELECT track_id, month, streams, likes, saves, shares, skips, false AS is_event FROM engagement_history
    UNION ALL
    SELECT track_id, strftime(event_ts, '%Y-%m'), (event_type = 'stream')::INT, (event_type = 'like')::INT,
           (event_type = 'save')::INT, (event_type = 'share')::INT, (event_type = 'skip')::INT, true
    FROM (SELECT DISTINCT event_id, track_id, event_type, event_ts FROM listening_events)
    WHERE track_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('stream', 'like', 'save', 'share', 'skip')
)
SELECT track_id, month,
       coalesce(sum(streams), 0)::BIGINT AS streams, coalesce(sum(likes), 0)::BIGINT AS likes,
       coalesce(sum(saves), 0)::BIGINT AS saves, coalesce(sum(shares), 0)::BIGINT AS shares,
       coalesce(sum(skips), 0)::BIGINT AS skips,
       CASE WHEN bool_and(is_event) THEN 'inserted' WHEN bool_or(is_event) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM parts
GROUP BY track_id, month
