WITH ranked AS (
    SELECT genre, true_ite_streams > quantile_cont(true_ite_streams, 0.75) OVER () AS relevant,
           row_number() OVER (PARTITION BY genre
               ORDER BY if(isnan(ranking_score), NULL, ranking_score) DESC NULLS LAST, track_id) AS k
    FROM campaigns JOIN prior_ranking_scores USING (track_id)
    WHERE NOT isnan(true_ite_streams)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY relevant DESC, k) AS ideal_k FROM ranked
)
SELECT genre, count(*) AS track_count, count(*) FILTER (relevant) AS relevant_count,
       coalesce(sum(1 / log2(k + 1)) FILTER (relevant AND k <= 10)
                / sum(1 / log2(ideal_k + 1)) FILTER (relevant AND ideal_k <= 10), 0) AS ndcg_at_10,
       coalesce(avg(ideal_k / k) FILTER (relevant), 0) AS average_precision,
       count(*) FILTER (relevant AND k <= 10) / 10 AS precision_at_10
FROM placed
GROUP BY genre
