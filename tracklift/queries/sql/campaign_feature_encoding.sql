WITH numbers AS (
    SELECT track_id, feature, if(isnan(x), NULL, x) AS x
    FROM (SELECT track_id, artist_popularity_score, release_age_days::DOUBLE AS release_age_days,
                 num_followers::DOUBLE AS num_followers, playlist_appearances::DOUBLE AS playlist_appearances,
                 listener_demo_gen_z_share, listener_demo_millennial_share, listener_demo_premium_share,
                 promotion_duration_days::DOUBLE AS promotion_duration_days, promotion_budget_usd,
                 historical_streams::DOUBLE AS historical_streams, completion_rate
          FROM campaigns)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (track_id))))
)
SELECT track_id, feature, coalesce((x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0), 0) AS encoded
FROM numbers
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT track_id, column_name || '=' || category, 1
FROM campaigns UNPIVOT (category FOR column_name IN (genre, artist_tier, promotion_type))
