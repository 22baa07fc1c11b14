WITH known AS (
    SELECT * FROM campaigns
    JOIN prior_lift_scores USING (track_id)
    LEFT JOIN prior_ranking_scores USING (track_id)
    WHERE t IN (0, 1) AND streams IS NOT NULL AND NOT isnan(true_ite_streams) AND NOT isnan(predicted_lift_score)
), approaches AS (
    SELECT ['uplift_model', 'ranking_model', 'historical_streams', 'engagement_index', 'engagement_prediction'] AS names
), scored AS (
    SELECT track_id, t, streams,
           (true_ite_streams > (SELECT quantile_cont(true_ite_streams, 0.75) FROM known))::INT AS relevant,
           unnest((SELECT names FROM approaches)) AS approach,
           unnest([predicted_lift_score, coalesce(if(isnan(ranking_score), NULL, ranking_score), predicted_lift_score),
                   historical_streams, engagement_index, 0.9::DOUBLE * engagement_index + 0.1::DOUBLE * streams])
                       AS score
    FROM known
), curve AS (
    SELECT approach, relevant, row_number() OVER so_far AS k, sum(relevant) OVER so_far AS hits,
           count(*) OVER whole AS n, sum(relevant) OVER whole AS all_hits,
           k * coalesce(avg(streams) FILTER (t = 1) OVER so_far - avg(streams) FILTER (t = 0) OVER so_far, 0) AS u
    FROM scored
    WINDOW whole AS (PARTITION BY approach),
           so_far AS (PARTITION BY approach ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, track_id)
), gaps AS (
    SELECT *, u - arg_max(u, k) OVER (PARTITION BY approach) * k / n AS gap FROM curve
), strips AS (
    SELECT *, (gap + lag(gap) OVER (PARTITION BY approach ORDER BY k)) / 2 / n AS strip FROM gaps
)
SELECT approach, count(k) AS row_count, coalesce(sum(strip), 0) AS qini,
       coalesce(sum(relevant / log2(k + 1)) FILTER (k <= 10)
                / sum(1 / log2(k + 1)) FILTER (k <= least(all_hits, 10)), 0) AS ndcg_at_10,
       coalesce(avg(hits / k) FILTER (relevant = 1), 0) AS average_precision,
       count(*) FILTER (relevant = 1 AND k <= 10) / 10 AS precision_at_10
FROM (SELECT unnest(names) AS approach FROM approaches) LEFT JOIN strips USING (approach)
GROUP BY approach
