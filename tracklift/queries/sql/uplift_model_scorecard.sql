WITH curve AS (
    SELECT predicted_lift_score AS lift, if(isnan(true_ite_streams), NULL, true_ite_streams) AS truth,
           row_number() OVER so_far AS k, count(*) OVER () AS n,
           k * coalesce(avg(streams) FILTER (t = 1) OVER so_far - avg(streams) FILTER (t = 0) OVER so_far, 0) AS u
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL AND NOT isnan(predicted_lift_score)
    WINDOW so_far AS (ORDER BY predicted_lift_score DESC, track_id)
), strips AS (
    SELECT *, arg_max(u, k) OVER () AS u_n, (u + lag(u) OVER (ORDER BY k)) / 2 / n AS strip FROM curve
)
SELECT count(*) AS row_count,
       coalesce(sum(strip - u_n * (k - 0.5) / n / n), 0) AS qini,
       qini / (abs(if(sum(strip) <> 0, sum(strip) - max(u_n) / 2, 1)) + 1e-8) AS auuc_normalized,
       avg(lift) AS mean_predicted_lift,
       avg(abs(lift - truth)) AS tau_mae,
       sqrt(avg((lift - truth) ^ 2)) AS tau_rmse,
       CASE WHEN count(DISTINCT truth) > 1 THEN 1 - avg((lift - truth) ^ 2) / var_pop(truth)
            ELSE (tau_mae = 0)::DOUBLE END AS tau_r2
FROM strips
