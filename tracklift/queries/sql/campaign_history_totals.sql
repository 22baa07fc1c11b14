SELECT track_id, genre, artist_tier, count(*) AS history_rows,
       coalesce(sum(streams), 0)::BIGINT AS historical_streams,
       coalesce(sum(likes), 0)::BIGINT AS historical_likes,
       coalesce(sum(saves), 0)::BIGINT AS historical_saves,
       coalesce(sum(shares), 0)::BIGINT AS historical_shares,
       coalesce(sum(skips), 0)::BIGINT AS historical_skips,
       avg(if(isnan(completion_rate), NULL, completion_rate)) AS avg_completion_rate
FROM tracks JOIN engagement_history USING (track_id)
GROUP BY track_id, genre, artist_tier
