WITH lifts AS (
    SELECT predicted_lift_score AS x FROM prior_lift_scores WHERE isfinite(predicted_lift_score)
), span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi FROM lifts
), counted AS (
    SELECT least(floor(50 * (x - (SELECT lo FROM span)) / (SELECT hi - lo FROM span)) + 1, 50)::INT AS bin,
           count(*) AS tracks
    FROM lifts
    GROUP BY 1
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS lower_edge, lo + bin * (hi - lo) / 50 AS upper_edge,
       coalesce(tracks, 0) AS track_count
FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM span WHERE lo IS NOT NULL)
LEFT JOIN counted USING (bin)
