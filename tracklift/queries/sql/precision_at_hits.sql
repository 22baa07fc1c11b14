WITH ranked AS (
    SELECT track_id, true_ite_streams > quantile_cont(true_ite_streams, 0.75) OVER () AS relevant,
           row_number() OVER (ORDER BY if(isnan(ranking_score), NULL, ranking_score) DESC NULLS LAST, track_id) AS k
    FROM campaigns JOIN prior_ranking_scores USING (track_id)
    WHERE NOT isnan(true_ite_streams)
)
SELECT k, track_id, row_number() OVER (ORDER BY k) AS hits, hits / k AS precision_at_k,
       hits / count(*) OVER () AS recall_at_k
FROM ranked
WHERE relevant
