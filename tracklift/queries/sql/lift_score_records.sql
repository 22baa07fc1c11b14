WITH floored AS (
    SELECT track_id, if(isnan(predicted_lift_score), NULL, predicted_lift_score) AS lift,
           if(NOT isnan(control_outcome_pred), greatest(control_outcome_pred, 0), NULL) AS mu_0
    FROM prior_lift_scores
), bounded AS (
    SELECT *, if(lift IS NULL OR mu_0 IS NULL, NULL, greatest(lift, 0 - mu_0)) AS tau FROM floored
)
SELECT track_id, mu_0 + tau AS mu_1, mu_0, tau, row_number() OVER (ORDER BY tau DESC NULLS LAST, track_id) AS rank
FROM bounded
