WITH history AS (
    SELECT track_id, avg(streams) AS mean, sum(saves) AS saved FROM engagement_history GROUP BY track_id
), known AS (
    SELECT track_id, if(isnan(predicted_lift_score), NULL, predicted_lift_score) AS lift,
           if(isnan(k.artist_popularity_score), NULL, k.artist_popularity_score) AS popularity, historical_streams, mean, saved,
           if(isnan(engagement_index), NULL, engagement_index) AS engagement,
           if(isnan(completion_rate), NULL, completion_rate) AS completion,
           if(streams <> 0, saves / streams, 0) AS rate
    FROM tracks k
    JOIN campaigns USING (track_id)
    JOIN prior_lift_scores USING (track_id)
    LEFT JOIN history USING (track_id)
)
SELECT track_id,
       coalesce(lift, 0) AS predicted_lift_score,
       coalesce(0.4 * completion + 0.3 * rate + 0.3 * popularity, 0) AS track_quality_score,
       coalesce(popularity, 0) AS artist_popularity_score,
       coalesce(historical_streams, 0)::DOUBLE AS historical_streams,
       coalesce(mean, 0) AS hist_streams_mean_6m,
       coalesce(saved, 0)::DOUBLE AS hist_saves_sum_6m,
       coalesce(engagement, 0) AS engagement_index,
       coalesce(completion, 0) AS completion_rate,
       coalesce(rate, 0) AS save_rate
FROM known
