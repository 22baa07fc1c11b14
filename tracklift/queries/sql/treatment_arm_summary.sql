WITH labelled AS (
    SELECT 'campaigns' AS source_table, t AS treatment, streams::DOUBLE AS y FROM campaigns
    UNION ALL
    SELECT 'campaign_observations', promoted, if(isnan(engagement), NULL, engagement) FROM campaign_observations
), arms AS (
    SELECT s.source_table,
           count(y) FILTER (treatment = 1) AS treated_count, count(y) FILTER (treatment = 0) AS control_count,
           count(l.source_table) AS row_count,
           avg(y) FILTER (treatment = 1) AS treated_mean, avg(y) FILTER (treatment = 0) AS control_mean
    FROM unnest(['campaigns', 'campaign_observations']) AS s(source_table)
    LEFT JOIN labelled l ON l.source_table = s.source_table
    GROUP BY s.source_table
)
SELECT source_table, treated_count, control_count, row_count - treated_count - control_count AS unusable_count,
       treated_count / nullif(treated_count + control_count, 0) AS promotion_rate, treated_mean, control_mean,
       coalesce(treated_mean - control_mean, 0) AS observed_uplift,
       treated_count >= 10 AND control_count >= 10 AS can_train
FROM arms
