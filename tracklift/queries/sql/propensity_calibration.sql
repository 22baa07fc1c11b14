WITH usable AS (
    SELECT track_id, if(propensity_score BETWEEN 0 AND 1 AND NOT isnan(propensity_score), propensity_score, NULL) AS chance FROM campaigns
), rescaled AS (
    SELECT track_id, chance * 0.25 / nullif(avg(chance) OVER (), 0) AS chance FROM usable
)
SELECT track_id, if(chance IS NULL, NULL, least(greatest(chance, 0.02), 0.98)) AS calibrated_propensity
FROM rescaled
