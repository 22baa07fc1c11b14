WITH curve AS (
    SELECT genre, t, row_number() OVER so_far AS k, count(*) OVER (PARTITION BY genre) AS n,
           k * coalesce(avg(streams) FILTER (t = 1) OVER so_far - avg(streams) FILTER (t = 0) OVER so_far, 0) AS u
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL
    WINDOW so_far AS (PARTITION BY genre
           ORDER BY if(isnan(predicted_lift_score), NULL, predicted_lift_score) DESC NULLS LAST, track_id)
), gaps AS (
    SELECT *, u - arg_max(u, k) OVER (PARTITION BY genre) * k / n AS gap FROM curve
), strips AS (
    SELECT *, (gap + lag(gap) OVER (PARTITION BY genre ORDER BY k)) / 2 / n AS strip FROM gaps
)
SELECT genre, count(*) AS track_count, count(*) FILTER (t = 1) AS treated_count,
       arg_max(u, k) AS total_uplift, coalesce(sum(strip), 0) AS qini
FROM strips
GROUP BY genre
