WITH history AS (
    SELECT track_id, sum(streams) AS total, avg(streams) AS mean, stddev_samp(streams) AS std, sum(saves) AS saved,
           list(streams ORDER BY month_index, streams) FILTER (streams IS NOT NULL) AS series
    FROM engagement_history
    GROUP BY track_id
)
SELECT track_id, k.genre, k.artist_tier,
       if(isnan(k.artist_popularity_score), NULL, k.artist_popularity_score) AS artist_popularity_score,
       k.release_age_days, k.num_followers, k.playlist_appearances,
       if(isnan(k.listener_demo_gen_z_share), NULL, k.listener_demo_gen_z_share) AS listener_demo_gen_z_share,
       if(isnan(k.listener_demo_millennial_share), NULL, k.listener_demo_millennial_share)
           AS listener_demo_millennial_share,
       if(isnan(k.listener_demo_premium_share), NULL, k.listener_demo_premium_share) AS listener_demo_premium_share,
       coalesce(total, 0)::DOUBLE AS hist_streams_sum_6m,
       coalesce(mean, 0) AS hist_streams_mean_6m,
       coalesce(std, 0) AS hist_streams_std_6m,
       coalesce(saved, 0)::DOUBLE AS hist_saves_sum_6m,
       CASE WHEN len(series) > 1 THEN (series[-1] - series[1]) / (len(series) - 1) ELSE 0 END AS stream_velocity_6m,
       promoted, t, promotion_type, promotion_duration_days,
       if(isnan(promotion_budget_usd), NULL, promotion_budget_usd) AS promotion_budget_usd,
       if(isnan(propensity_score), NULL, propensity_score) AS propensity_score,
       if(promotion_type = 'homepage', 1, 0)::BIGINT AS promo_type_homepage,
       if(promotion_type = 'playlist', 1, 0)::BIGINT AS promo_type_playlist,
       if(promotion_type = 'push_notification', 1, 0)::BIGINT AS promo_type_push,
       if(promotion_type = 'recommendation_slot', 1, 0)::BIGINT AS promo_type_recommendation,
       streams, likes, saves, shares,
       if(isnan(completion_rate), NULL, completion_rate) AS completion_rate,
       if(isnan(engagement_index), NULL, engagement_index) AS engagement_index,
       historical_streams,
       if(streams <> 0, saves / streams, 0) AS save_rate,
       if(streams <> 0, shares / streams, 0) AS share_rate,
       if(historical_streams <> 0, historical_skips / historical_streams, 0) AS skip_rate,
       if(isnan(true_ite_streams), NULL, true_ite_streams) AS true_ite_streams
FROM tracks k
JOIN campaigns USING (track_id)
LEFT JOIN history USING (track_id)
