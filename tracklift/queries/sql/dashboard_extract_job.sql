SELECT track_id,
       row_number() OVER (ORDER BY if(isnan(r.ranking_score), NULL, r.ranking_score) DESC NULLS LAST, track_id)
           AS promotion_rank,
       if(isnan(r.ranking_score), NULL, r.ranking_score) AS ranking_score,
       if(isnan(predicted_lift_score), NULL, predicted_lift_score) AS predicted_lift_score,
       genre, artist_tier, streams, historical_streams
FROM campaigns
JOIN prior_lift_scores USING (track_id)
JOIN prior_ranking_scores r USING (track_id)
QUALIFY promotion_rank <= 50
