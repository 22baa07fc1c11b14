SELECT track_id, t::INT AS treatment, streams::DOUBLE AS outcome, genre, artist_tier,
       if(isnan(artist_popularity_score), NULL, artist_popularity_score) AS artist_popularity_score,
       release_age_days, num_followers, playlist_appearances,
       if(isnan(listener_demo_gen_z_share), NULL, listener_demo_gen_z_share) AS listener_demo_gen_z_share,
       if(isnan(listener_demo_millennial_share), NULL, listener_demo_millennial_share)
           AS listener_demo_millennial_share,
       if(isnan(listener_demo_premium_share), NULL, listener_demo_premium_share) AS listener_demo_premium_share,
       historical_streams
FROM campaigns
WHERE t IN (0, 1) AND streams IS NOT NULL
