WITH targets AS (
    SELECT track_id, coalesce(if(isnan(true_ite_streams), NULL, true_ite_streams),
       if(isnan(predicted_lift_score), NULL, predicted_lift_score)) AS target
    FROM campaigns JOIN prior_lift_scores USING (track_id)
)
SELECT *, if(target > threshold, 1, 0) AS relevance
FROM (SELECT *, (SELECT quantile_cont(target, 0.75) FROM targets) AS threshold FROM targets)
