SELECT track_id, t,
       if(t = 1, promotion_type, 'none') AS promotion_type,
       if(t = 1, promotion_duration_days, 0) AS promotion_duration_days,
       if(t = 1, if(isnan(promotion_budget_usd), NULL, promotion_budget_usd), 0) AS promotion_budget_usd,
       CASE WHEN t = 1 THEN false
            WHEN c.promotion_type = 'none' AND c.promotion_duration_days = 0 AND c.promotion_budget_usd = 0 THEN false
            ELSE true END AS was_cleared
FROM campaigns c
