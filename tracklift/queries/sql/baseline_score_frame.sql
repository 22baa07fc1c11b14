SELECT track_id, t, streams, if(isnan(l.predicted_lift_score), NULL, l.predicted_lift_score) AS predicted_lift_score,
       coalesce(if(isnan(r.ranking_score), NULL, r.ranking_score),
       if(isnan(l.predicted_lift_score), NULL, l.predicted_lift_score)) AS ranking_score,
       if(isnan(r.ranking_score), NULL, r.ranking_score) IS NULL AS used_fallback,
       historical_streams, if(isnan(c.engagement_index), NULL, c.engagement_index) AS engagement_index,
       0.9::DOUBLE * if(isnan(c.engagement_index), NULL, c.engagement_index) + 0.1::DOUBLE * streams
           AS engagement_prediction,
       coalesce(if(isnan(promotion_budget_usd), NULL, promotion_budget_usd), 0) AS budget_usd
FROM campaigns c
JOIN prior_lift_scores l USING (track_id)
LEFT JOIN prior_ranking_scores r USING (track_id)
