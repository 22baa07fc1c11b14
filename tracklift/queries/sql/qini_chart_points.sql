WITH scored AS (
    SELECT track_id, t, streams,
           unnest(['uplift_model', 'historical_streams', 'engagement_index']) AS approach,
           unnest([predicted_lift_score, historical_streams, engagement_index]) AS score
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL
), curve AS (
    SELECT approach, row_number() OVER so_far AS k, count(*) OVER (PARTITION BY approach) AS n,
           k * coalesce(avg(streams) FILTER (t = 1) OVER so_far - avg(streams) FILTER (t = 0) OVER so_far, 0) AS u
    FROM scored
    WINDOW so_far AS (PARTITION BY approach ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, track_id)
)
SELECT approach, k, k / n AS fraction, u AS cumulative_uplift,
       arg_max(u, k) OVER (PARTITION BY approach) * (k / n) AS random_uplift
FROM curve
WHERE k IN (SELECT (j * (SELECT max(n) FROM curve) + 999) // 1000 FROM range(1, 1001) AS steps(j))
