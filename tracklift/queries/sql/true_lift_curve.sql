SELECT row_number() OVER so_far AS k, track_id, k / count(*) OVER () AS fraction,
       sum(true_ite_streams) OVER so_far / count(*) OVER () AS cumulative_true_lift
FROM campaigns JOIN prior_lift_scores USING (track_id)
WHERE NOT isnan(true_ite_streams)
WINDOW so_far AS (ORDER BY if(isnan(predicted_lift_score), NULL, predicted_lift_score) DESC NULLS LAST, track_id)
