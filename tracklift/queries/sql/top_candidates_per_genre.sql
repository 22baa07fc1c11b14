SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY predicted_lift_score DESC, track_id))::INT AS genre_rank,
       track_id, artist_tier, predicted_lift_score
FROM tracks JOIN prior_lift_scores USING (track_id)
WHERE NOT isnan(predicted_lift_score)
QUALIFY genre_rank <= 100
