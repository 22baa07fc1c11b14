SELECT 'tracks_rows' AS check_name, count(*) AS found FROM tracks
UNION ALL SELECT 'history_rows', count(*) FROM engagement_history
UNION ALL SELECT 'campaign_rows', count(*) FROM campaigns
UNION ALL SELECT 'master_rows', count(*) FROM tracks JOIN campaigns USING (track_id)
UNION ALL SELECT 'repeated_history_keys', count(*)
          FROM (SELECT 1 FROM engagement_history GROUP BY track_id, month_index HAVING count(*) > 1)
UNION ALL SELECT 'uncatalogued_history_rows', count(*) FROM engagement_history ANTI JOIN tracks USING (track_id)
UNION ALL SELECT 'uncatalogued_campaigns', count(*) FROM campaigns ANTI JOIN tracks USING (track_id)
UNION ALL SELECT 'tracks_without_history', count(*) FROM tracks ANTI JOIN engagement_history USING (track_id)
UNION ALL SELECT 'tracks_without_campaign', count(*) FROM tracks ANTI JOIN campaigns USING (track_id)
UNION ALL SELECT 'bad_treatment', count(*) FROM campaigns WHERE t IS NULL OR t NOT IN (0, 1)
UNION ALL SELECT 'missing_outcome', count(*) FROM campaigns WHERE streams IS NULL
