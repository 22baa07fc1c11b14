WITH scored AS (
    SELECT track_id, t, if(isnan(true_ite_streams), NULL, true_ite_streams) AS truth,
           unnest(['uplift_model', 'ranking_model', 'historical_streams', 'engagement_index']) AS approach,
           unnest([predicted_lift_score, coalesce(if(isnan(ranking_score), NULL, ranking_score), predicted_lift_score),
                   historical_streams, engagement_index]) AS score
    FROM campaigns
    JOIN prior_lift_scores USING (track_id)
    LEFT JOIN prior_ranking_scores USING (track_id)
), queued AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY approach
           ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, track_id) <= 500
)
SELECT approach, count(track_id) AS slots,
       count(*) FILTER (track_id IN (SELECT track_id FROM queued WHERE approach = 'uplift_model')) AS shared_tracks,
       count(*) FILTER (t = 1) AS already_promoted, coalesce(sum(truth), 0) AS incremental_streams
FROM unnest(['uplift_model', 'ranking_model', 'historical_streams', 'engagement_index']) AS wanted(approach)
LEFT JOIN queued USING (approach)
GROUP BY approach
