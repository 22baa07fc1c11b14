SELECT genre, artist_tier, count(*) FILTER (t = 1) AS treated_count, count(*) FILTER (t = 0) AS control_count,
       avg(t) AS promotion_rate,
       coalesce(avg(streams) FILTER (t = 1) - avg(streams) FILTER (t = 0), 0) AS observed_uplift,
       avg(if(isnan(predicted_lift_score), NULL, predicted_lift_score)) AS mean_predicted_lift,
       avg(if(isnan(true_ite_streams), NULL, true_ite_streams)) AS mean_true_lift
FROM campaigns LEFT JOIN prior_lift_scores USING (track_id)
WHERE t IN (0, 1) AND streams IS NOT NULL
GROUP BY genre, artist_tier
