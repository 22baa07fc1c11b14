WITH treated AS (
    SELECT promotion_type, count(*) AS treated_count, avg(streams) AS treated_mean,
           (SELECT avg(streams) FROM campaigns WHERE t = 0) AS control_mean,
           coalesce(sum(if(isnan(promotion_budget_usd), NULL, promotion_budget_usd)), 0) AS total_budget_usd
    FROM campaigns
    WHERE t = 1 AND streams IS NOT NULL
    GROUP BY promotion_type
)
SELECT promotion_type, treated_count, treated_mean, control_mean,
       coalesce(treated_mean - control_mean, 0) AS observed_uplift, total_budget_usd,
       if(total_budget_usd > 0, observed_uplift * treated_count / total_budget_usd, 0) AS streams_per_usd
FROM treated
