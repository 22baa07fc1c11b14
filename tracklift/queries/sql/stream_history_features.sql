SELECT track_id, count(*) AS history_rows,
       coalesce(sum(streams), 0)::DOUBLE AS hist_streams_sum_6m,
       coalesce(avg(streams), 0) AS hist_streams_mean_6m,
       coalesce(stddev_samp(streams), 0) AS hist_streams_std_6m,
       coalesce(sum(saves), 0)::DOUBLE AS hist_saves_sum_6m,
       coalesce(sum(shares), 0)::DOUBLE AS hist_shares_sum_6m,
       coalesce(sum(skips), 0)::DOUBLE AS hist_skips_sum_6m,
       coalesce(avg(if(isnan(completion_rate), NULL, completion_rate)), 0) AS hist_completion_mean_6m,
       coalesce((last(streams ORDER BY month_index, streams) FILTER (streams IS NOT NULL)
                 - first(streams ORDER BY month_index, streams) FILTER (streams IS NOT NULL))
                / nullif(count(streams) - 1, 0), 0) AS stream_velocity_6m
FROM engagement_history
GROUP BY track_id
