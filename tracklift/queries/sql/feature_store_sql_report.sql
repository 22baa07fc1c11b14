WITH history AS (SELECT track_id, sum(streams) AS total FROM engagement_history GROUP BY track_id)
SELECT k.genre, promotion_type,
       count(*) AS track_count,
       count(*) FILTER (t = 1) AS promoted_count,
       coalesce(sum(if(isnan(promotion_budget_usd), NULL, promotion_budget_usd)), 0) AS total_budget_usd,
       coalesce(sum(streams), 0)::BIGINT AS total_streams,
       coalesce(sum(total), 0)::BIGINT AS total_history_streams,
       avg(if(streams <> 0, saves / streams, 0)) AS mean_save_rate
FROM tracks k
JOIN campaigns USING (track_id)
LEFT JOIN history USING (track_id)
GROUP BY k.genre, promotion_type
