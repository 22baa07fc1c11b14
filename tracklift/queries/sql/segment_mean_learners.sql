WITH outcomes AS (
    SELECT track_id, artist_tier, t, streams,
           greatest(coalesce(avg(streams) FILTER (t = 1) OVER by_genre, avg(streams) FILTER (t = 1) OVER ()), 0) AS m1,
           greatest(coalesce(avg(streams) FILTER (t = 0) OVER by_genre, avg(streams) FILTER (t = 0) OVER ()), 0) AS m0,
           avg(streams) OVER by_genre AS m, avg(t) OVER by_genre AS g, t - least(greatest(g, 0.05), 0.95) AS r
    FROM campaigns
    WHERE t IN (0, 1) AND streams IS NOT NULL
    WINDOW by_genre AS (PARTITION BY genre)
    QUALIFY min(t) OVER () < max(t) OVER ()
)
SELECT track_id, m1 - m0 AS t_lift,
       g * coalesce(avg(streams - m0) FILTER (t = 1) OVER by_tier, avg(streams - m0) FILTER (t = 1) OVER ())
       + (1 - g) * coalesce(avg(m1 - streams) FILTER (t = 0) OVER by_tier, avg(m1 - streams) FILTER (t = 0) OVER ())
           AS x_lift,
       sum(r * r * least(greatest((streams - m) / r, -500), 500)) OVER by_tier / sum(r * r) OVER by_tier AS r_lift
FROM outcomes
WINDOW by_tier AS (PARTITION BY artist_tier)
