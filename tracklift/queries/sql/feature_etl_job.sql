WITH history AS (
    SELECT track_id, sum(streams) AS total, avg(streams) AS mean, stddev_samp(streams) AS std,
           sum(saves) AS saves, sum(shares) AS shares, sum(skips) AS skips,
           avg(if(isnan(completion_rate), NULL, completion_rate)) AS completion,
           list(streams ORDER BY month_index, streams) FILTER (streams IS NOT NULL) AS series
    FROM engagement_history
    GROUP BY track_id
), features AS (
    SELECT track_id, genre, artist_tier,
           if(isnan(artist_popularity_score), NULL, artist_popularity_score) AS artist_popularity_score,
           release_age_days, num_followers, playlist_appearances,
           if(isnan(listener_demo_gen_z_share), NULL, listener_demo_gen_z_share) AS listener_demo_gen_z_share,
           if(isnan(listener_demo_millennial_share), NULL, listener_demo_millennial_share)
               AS listener_demo_millennial_share,
           if(isnan(listener_demo_premium_share), NULL, listener_demo_premium_share) AS listener_demo_premium_share,
           coalesce(total, 0)::DOUBLE AS hist_streams_sum_6m,
           coalesce(mean, 0) AS hist_streams_mean_6m,
           coalesce(std, 0) AS hist_streams_std_6m,
           coalesce(saves, 0)::DOUBLE AS hist_saves_sum_6m,
           coalesce(shares, 0)::DOUBLE AS hist_shares_sum_6m,
           coalesce(skips, 0)::DOUBLE AS hist_skips_sum_6m,
           coalesce(completion, 0) AS hist_completion_mean_6m,
           CASE WHEN len(series) > 1 THEN (series[-1] - series[1]) / (len(series) - 1) ELSE 0 END AS stream_velocity_6m
    FROM tracks LEFT JOIN history USING (track_id)
)
SELECT *,
       coalesce((artist_popularity_score - avg(artist_popularity_score) OVER ())
                / nullif(stddev_samp(artist_popularity_score) OVER (), 0), 0) AS artist_popularity_score_normalized,
       coalesce((release_age_days - avg(release_age_days) OVER ())
                / nullif(stddev_samp(release_age_days) OVER (), 0), 0) AS release_age_days_normalized,
       coalesce((num_followers - avg(num_followers) OVER ())
                / nullif(stddev_samp(num_followers) OVER (), 0), 0) AS num_followers_normalized,
       coalesce((playlist_appearances - avg(playlist_appearances) OVER ())
                / nullif(stddev_samp(playlist_appearances) OVER (), 0), 0) AS playlist_appearances_normalized,
       coalesce((hist_streams_sum_6m - avg(hist_streams_sum_6m) OVER ())
                / nullif(stddev_samp(hist_streams_sum_6m) OVER (), 0), 0) AS hist_streams_sum_6m_normalized,
       coalesce((hist_streams_mean_6m - avg(hist_streams_mean_6m) OVER ())
                / nullif(stddev_samp(hist_streams_mean_6m) OVER (), 0), 0) AS hist_streams_mean_6m_normalized
FROM features
