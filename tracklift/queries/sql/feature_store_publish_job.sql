SELECT 'track_features' AS table_name, 19 AS column_count, count(*) AS row_count,
       count(DISTINCT track_id) AS track_count, count(*) AS stamped_rows,
       (SELECT coalesce(sum(streams), 0)::DOUBLE FROM engagement_history SEMI JOIN tracks USING (track_id))
           AS control_total
FROM tracks
UNION ALL
SELECT 'promotion_features', 12, count(*), count(DISTINCT track_id), count(*),
       count(*) FILTER (promotion_type = 'playlist')
FROM campaigns
UNION ALL
SELECT 'engagement_features', 15, count(*), count(DISTINCT track_id), count(*),
       coalesce(sum(saves / nullif(streams, 0)), 0)
FROM campaigns
