WITH known AS (
    SELECT track_id, if(isnan(promotion_budget_usd), NULL, promotion_budget_usd) AS budget,
           promotion_duration_days::DOUBLE AS duration, historical_streams::DOUBLE AS look_back
    FROM campaigns
)
SELECT track_id,
       coalesce(budget, (SELECT median(budget) FROM known)) AS promotion_budget_usd,
       coalesce(duration, (SELECT median(duration) FROM known)) AS promotion_duration_days,
       coalesce(look_back, (SELECT median(look_back) FROM known)) AS historical_streams,
       (budget IS NULL)::INT + (duration IS NULL)::INT + (look_back IS NULL)::INT AS missing_count
FROM known
