WITH curve AS (
    SELECT row_number() OVER so_far AS k, track_id, k / count(*) OVER () AS fraction,
           k * coalesce(avg(streams) FILTER (t = 1) OVER so_far - avg(streams) FILTER (t = 0) OVER so_far, 0)
               AS cumulative_uplift
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL
    WINDOW so_far AS (ORDER BY if(isnan(predicted_lift_score), NULL, predicted_lift_score) DESC NULLS LAST, track_id)
)
SELECT *, arg_max(cumulative_uplift, k) OVER () * fraction AS random_uplift FROM curve
