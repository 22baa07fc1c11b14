WITH ranked AS (
    SELECT predicted_lift_score AS lift, true_ite_streams AS truth, count(*) OVER () AS n,
           row_number() OVER (ORDER BY predicted_lift_score DESC, track_id) AS k
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE NOT isnan(predicted_lift_score) AND NOT isnan(true_ite_streams)
)
SELECT (10 * (k - 1) // n + 1)::INT AS decile, count(*) AS track_count, avg(lift) AS mean_predicted,
       avg(truth) AS mean_true, avg(abs(lift - truth)) AS mean_absolute_error
FROM ranked
GROUP BY decile
