WITH priced AS (
    SELECT track_id, t,
           if(isfinite(promotion_budget_usd) AND promotion_budget_usd > 0, ceil(promotion_budget_usd), NULL) AS price
    FROM campaigns
), offers AS (
    SELECT track_id, predicted_lift_score AS lift,
           coalesce(price, (SELECT quantile_disc(price, 0.5) FROM priced)) AS cost_usd
    FROM priced JOIN prior_lift_scores USING (track_id)
    WHERE isfinite(lift) AND lift > 0
)
SELECT track_id, row_number() OVER so_far AS roi_rank, cost_usd, lift / cost_usd AS lift_per_usd,
       sum(cost_usd) OVER so_far AS cumulative_cost_usd, sum(lift) OVER so_far AS cumulative_lift, budget_usd,
       sum(cost_usd) OVER so_far <= budget_usd AS is_funded
FROM offers, (SELECT coalesce(sum(price), 0) AS budget_usd FROM priced WHERE t = 1)
WHERE cost_usd IS NOT NULL
WINDOW so_far AS (ORDER BY lift / cost_usd DESC, track_id)
