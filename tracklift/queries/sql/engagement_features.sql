SELECT track_id, streams, likes, saves, shares,
       if(isnan(completion_rate), NULL, completion_rate) AS completion_rate,
       if(isnan(engagement_index), NULL, engagement_index) AS engagement_index,
       historical_streams, historical_saves, historical_shares, historical_skips,
       if(streams <> 0, saves / streams, 0) AS save_rate,
       if(streams <> 0, shares / streams, 0) AS share_rate,
       if(historical_streams <> 0, historical_skips / historical_streams, 0) AS skip_rate
FROM campaigns
