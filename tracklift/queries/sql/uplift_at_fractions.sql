WITH scored AS (
    SELECT track_id, t, streams,
           unnest(['uplift_model', 'historical_streams', 'engagement_index']) AS approach,
           unnest([predicted_lift_score, historical_streams, engagement_index]) AS score
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY approach) AS n,
           row_number() OVER (PARTITION BY approach
               ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, track_id) AS k
    FROM scored
)
SELECT approach, top_percent, count(*) AS targeted,
       count(*) FILTER (t = 1) AS treated_count, count(*) FILTER (t = 0) AS control_count,
       coalesce(avg(streams) FILTER (t = 1) - avg(streams) FILTER (t = 0), 0) AS observed_uplift
FROM (SELECT *, unnest(range(10, 101, 10))::INT AS top_percent FROM ranked)
WHERE k <= greatest(n * top_percent // 100, 1)
GROUP BY approach, top_percent
