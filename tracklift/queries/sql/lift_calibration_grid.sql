WITH pairs AS (
    SELECT true_ite_streams AS actual, predicted_lift_score AS predicted
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE isfinite(true_ite_streams) AND isfinite(predicted_lift_score)
), extremes AS (
    SELECT *, min(least(actual, predicted)) OVER () AS smallest, max(greatest(actual, predicted)) OVER () AS largest
    FROM pairs
), scaled AS (
    SELECT *, smallest - if(smallest = largest, 0.5, 0) AS lo, largest + if(smallest = largest, 0.5, 0) AS hi
    FROM extremes
)
SELECT least(floor(50 * (actual - lo) / (hi - lo)) + 1, 50)::INT AS true_bin,
       least(floor(50 * (predicted - lo) / (hi - lo)) + 1, 50)::INT AS predicted_bin,
       count(*) AS track_count, avg(actual) AS mean_true, avg(predicted) AS mean_predicted
FROM scaled
GROUP BY true_bin, predicted_bin
