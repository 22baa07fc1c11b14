WITH everyone AS (
    SELECT false AS trains, * FROM candidate_tracks
    UNION ALL BY NAME
    SELECT true AS trains, * FROM campaign_observations
), numbers AS (
    SELECT candidate_id, trains, feature, if(isnan(x), NULL, x) AS x
    FROM (SELECT candidate_id, trains, artist_monthly_listeners, track_popularity_score, prior_stream_velocity,
                 social_mention_count, days_since_release::DOUBLE AS days_since_release, acousticness, danceability,
                 existing_playlist_placements::DOUBLE AS existing_playlist_placements
          FROM everyone)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (candidate_id, trains))))
), texts AS (
    SELECT candidate_id, trains, column_name || '=' || category AS feature
    FROM everyone
    UNPIVOT (category FOR column_name IN (genre, artist_tier, release_recency_bucket, playlist_inclusion))
), scales AS (
    SELECT feature, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS std
    FROM numbers WHERE trains GROUP BY feature
)
SELECT candidate_id, feature, coalesce((x - mean) / std, 0) AS encoded
FROM numbers LEFT JOIN scales USING (feature)
WHERE NOT trains
UNION ALL
SELECT candidate_id, feature, 1
FROM texts
WHERE NOT trains AND feature IN (SELECT feature FROM texts WHERE trains)
