SELECT track_id, promoted, t, promotion_type, promotion_duration_days,
       if(isnan(promotion_budget_usd), NULL, promotion_budget_usd) AS promotion_budget_usd,
       if(isnan(propensity_score), NULL, propensity_score) AS propensity_score,
       if(promotion_type = 'homepage', 1, 0)::BIGINT AS promo_type_homepage,
       if(promotion_type = 'playlist', 1, 0)::BIGINT AS promo_type_playlist,
       if(promotion_type = 'push_notification', 1, 0)::BIGINT AS promo_type_push,
       if(promotion_type = 'recommendation_slot', 1, 0)::BIGINT AS promo_type_recommendation
FROM campaigns
