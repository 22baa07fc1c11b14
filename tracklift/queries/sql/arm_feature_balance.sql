WITH numbers AS (
    SELECT t, feature, x
    FROM (SELECT t, COLUMNS('popularity|release_age|followers|appearances|listener_demo|historical')::DOUBLE
          FROM campaigns WHERE t IN (0, 1))
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (t))))
    WHERE NOT isnan(x)
)
SELECT feature, count(x) FILTER (t = 1) AS treated_count, count(x) FILTER (t = 0) AS control_count,
       avg(x) FILTER (t = 1) AS treated_mean, avg(x) FILTER (t = 0) AS control_mean,
       (treated_mean - control_mean) / coalesce(nullif(stddev_pop(x), 0), 1) AS standardized_gap
FROM unnest(['artist_popularity_score', 'release_age_days', 'num_followers', 'playlist_appearances',
             'listener_demo_gen_z_share', 'listener_demo_millennial_share', 'listener_demo_premium_share',
             'historical_streams', 'historical_saves', 'historical_shares', 'historical_skips']) AS wanted(feature)
LEFT JOIN numbers USING (feature)
GROUP BY feature
