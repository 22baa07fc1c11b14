WITH requests AS (
    SELECT DISTINCT ON (request_id) * FROM score_requests
), faults AS (
    SELECT request_id, count(*) AS bad
    FROM (SELECT request_id, unnest(track_list) AS e FROM requests)
    WHERE NOT coalesce(
        e.track_id || e.genre || e.artist_tier || e.release_recency_bucket || e.playlist_inclusion IS NOT NULL
        AND e.track_popularity_score BETWEEN 0 AND 1 AND NOT isnan(e.track_popularity_score)
        AND e.acousticness BETWEEN 0 AND 1 AND NOT isnan(e.acousticness)
        AND e.danceability BETWEEN 0 AND 1 AND NOT isnan(e.danceability)
        AND e.artist_monthly_listeners >= 0 AND NOT isnan(e.artist_monthly_listeners)
        AND e.prior_stream_velocity >= 0 AND NOT isnan(e.prior_stream_velocity)
        AND e.social_mention_count >= 0 AND NOT isnan(e.social_mention_count)
        AND e.days_since_release >= 0 AND e.existing_playlist_placements >= 0, false)
    GROUP BY request_id
)
SELECT request_id, coalesce(len(track_list), 0)::INT AS entry_count, coalesce(bad, 0)::INT AS bad_entries,
       CASE WHEN coalesce(endpoint, '') NOT IN ('score', 'rank') THEN 'bad_endpoint'
            WHEN track_list IS NULL THEN 'missing_tracks'
            WHEN endpoint = 'rank' AND coalesce(top_k, 100) NOT BETWEEN 1 AND 10000 THEN 'bad_top_k'
            WHEN bad > 0 THEN 'bad_track'
            ELSE 'ok' END AS status
FROM requests LEFT JOIN faults USING (request_id)
