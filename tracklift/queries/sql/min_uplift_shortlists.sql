WITH wanted AS (
    SELECT DISTINCT request_id, coalesce(top_k, 100) AS top_k,
       coalesce(if(isnan(min_uplift), NULL, min_uplift), 0) AS min_uplift,
           entry.track_id AS track_id
    FROM (SELECT request_id, top_k, min_uplift, unnest(track_list) AS entry FROM score_requests WHERE endpoint = 'rank')
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY predicted_lift_score DESC, track_id) AS rank,
       track_id, predicted_lift_score
FROM wanted JOIN prior_lift_scores USING (track_id)
WHERE top_k BETWEEN 1 AND 10000 AND NOT isnan(predicted_lift_score)
  AND (min_uplift <= 0 OR predicted_lift_score >= min_uplift)
QUALIFY rank <= top_k
