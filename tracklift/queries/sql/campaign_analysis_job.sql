WITH measured AS (
    SELECT unnest(['promoted', 'streams', 'true_ite_streams']) AS column_name,
           unnest([promoted, streams, if(isnan(true_ite_streams), NULL, true_ite_streams)]) AS x
    FROM campaigns
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM unnest(['promoted', 'streams', 'true_ite_streams']) AS wanted(column_name)
LEFT JOIN measured USING (column_name)
GROUP BY column_name
