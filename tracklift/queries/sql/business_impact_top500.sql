SELECT count(*) AS slots,
       coalesce(sum(if(isnan(true_ite_streams), NULL, true_ite_streams)), 0) AS incremental_streams,
       0.08 * incremental_streams AS incremental_saves,
       coalesce(sum(if(isnan(promotion_budget_usd), NULL, promotion_budget_usd)), 0) AS total_budget_usd,
       if(total_budget_usd > 0, incremental_streams / total_budget_usd, 0) AS promotion_efficiency
FROM (SELECT * FROM campaigns JOIN prior_lift_scores USING (track_id)
      ORDER BY if(isnan(predicted_lift_score), NULL, predicted_lift_score) DESC NULLS LAST, track_id
      LIMIT 500)
