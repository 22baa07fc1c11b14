WITH history AS (
    SELECT track_id, sum(streams) AS total, avg(streams) AS mean FROM engagement_history GROUP BY track_id
), measured AS (
    SELECT column_name, x
    FROM (SELECT artist_popularity_score, release_age_days::DOUBLE AS release_age_days,
                 num_followers::DOUBLE AS num_followers, playlist_appearances::DOUBLE AS playlist_appearances,
                 coalesce(total, 0)::DOUBLE AS hist_streams_sum_6m, coalesce(mean, 0) AS hist_streams_mean_6m
          FROM tracks LEFT JOIN history USING (track_id))
    UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name, x
    FROM (SELECT promotion_budget_usd, promotion_duration_days::DOUBLE AS promotion_duration_days,
                 historical_streams::DOUBLE AS historical_streams
          FROM campaigns)
    UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), wanted AS (
    SELECT column_name, unnest(['mean', 'std']) AS statistic
    FROM unnest(['artist_popularity_score', 'release_age_days', 'num_followers', 'playlist_appearances',
                 'hist_streams_sum_6m', 'hist_streams_mean_6m']) AS scaled(column_name)
    UNION ALL
    SELECT unnest(['promotion_budget_usd', 'promotion_duration_days', 'historical_streams']), 'median'
)
SELECT column_name, statistic,
       CASE statistic WHEN 'mean' THEN avg(x)
                      WHEN 'std' THEN coalesce(nullif(stddev_samp(x), 0), 1)
                      ELSE quantile_cont(x, 0.5) END AS stat_value
FROM wanted LEFT JOIN (SELECT * FROM measured WHERE NOT isnan(x)) USING (column_name)
GROUP BY column_name, statistic
