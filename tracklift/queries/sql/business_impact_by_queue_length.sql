WITH queues AS (
    SELECT row_number() OVER so_far AS slots, count(*) OVER () AS n,
           coalesce(sum(if(isnan(true_ite_streams), NULL, true_ite_streams)) OVER so_far, 0) AS gain,
           coalesce(sum(if(isnan(promotion_budget_usd), NULL, promotion_budget_usd)) OVER so_far, 0) AS cost
    FROM campaigns JOIN prior_lift_scores USING (track_id)
    WINDOW so_far AS (ORDER BY if(isnan(predicted_lift_score), NULL, predicted_lift_score) DESC NULLS LAST, track_id)
)
SELECT slots, gain AS incremental_streams, 0.08 * gain AS incremental_saves, cost AS total_budget_usd,
       if(cost > 0, gain / cost, 0) AS promotion_efficiency
FROM queues
WHERE slots IN (SELECT (j * (SELECT max(n) FROM queues) + 999) // 1000 FROM range(1, 1001) AS steps(j))
