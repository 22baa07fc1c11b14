WITH bands AS (
    SELECT least(floor(10 * propensity_score), 9)::INT AS band,
           count(*) FILTER (t = 1) AS treated_count, count(*) FILTER (t = 0) AS control_count,
           avg(propensity_score) AS mean_propensity,
           avg(streams) FILTER (t = 1) - avg(streams) FILTER (t = 0) AS gap
    FROM campaigns
    WHERE t IN (0, 1) AND streams IS NOT NULL AND propensity_score BETWEEN 0 AND 1 AND NOT isnan(propensity_score)
    GROUP BY band
)
SELECT band, treated_count, control_count, mean_propensity, coalesce(gap, 0) AS observed_uplift,
       (SELECT sum(gap * (treated_count + control_count)) / sum(treated_count + control_count)
        FROM bands WHERE gap IS NOT NULL) AS adjusted_uplift
FROM bands
