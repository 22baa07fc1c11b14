SELECT candidate_id, track_id, failed_fields = '' AS is_valid, failed_fields
FROM (SELECT candidate_id, track_id, concat_ws(',',
          if(acousticness BETWEEN 0 AND 1 AND NOT isnan(acousticness), NULL, 'acousticness'),
          if(artist_monthly_listeners >= 0 AND NOT isnan(artist_monthly_listeners), NULL, 'artist_monthly_listeners'),
          if(artist_tier IS NULL, 'artist_tier', NULL),
          if(danceability BETWEEN 0 AND 1 AND NOT isnan(danceability), NULL, 'danceability'),
          if(days_since_release >= 0, NULL, 'days_since_release'),
          if(existing_playlist_placements >= 0, NULL, 'existing_playlist_placements'),
          if(genre IS NULL, 'genre', NULL),
          if(playlist_inclusion IS NULL, 'playlist_inclusion', NULL),
          if(prior_stream_velocity >= 0 AND NOT isnan(prior_stream_velocity), NULL, 'prior_stream_velocity'),
          if(release_recency_bucket IS NULL, 'release_recency_bucket', NULL),
          if(social_mention_count >= 0 AND NOT isnan(social_mention_count), NULL, 'social_mention_count'),
          if(track_id IS NULL, 'track_id', NULL),
          if(track_popularity_score BETWEEN 0 AND 1 AND NOT isnan(track_popularity_score), NULL, 'track_popularity_score')) AS failed_fields
      FROM candidate_tracks)
