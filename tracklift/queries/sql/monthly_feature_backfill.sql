WITH wanted AS (
    SELECT track_id, month_index, unnest([3, 6]) AS window_months
    FROM (SELECT DISTINCT track_id, month_index FROM engagement_history)
)
SELECT w.track_id, w.month_index, window_months,
       coalesce(sum(streams), 0)::DOUBLE AS streams_sum,
       coalesce(avg(streams), 0) AS streams_mean,
       coalesce(stddev_samp(streams), 0) AS streams_std,
       coalesce(sum(saves), 0)::DOUBLE AS saves_sum,
       coalesce(avg(if(isnan(completion_rate), NULL, completion_rate)), 0) AS completion_mean,
       coalesce((last(streams ORDER BY h.month_index, streams) FILTER (streams IS NOT NULL)
                 - first(streams ORDER BY h.month_index, streams) FILTER (streams IS NOT NULL))
                / nullif(count(streams) - 1, 0), 0) AS stream_velocity
FROM wanted w
JOIN engagement_history h
  ON h.track_id = w.track_id AND h.month_index BETWEEN w.month_index - window_months + 1 AND w.month_index
GROUP BY w.track_id, w.month_index, window_months
