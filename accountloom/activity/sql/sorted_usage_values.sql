-- The values, in order, whose quantiles usage_percentiles_approx estimates.
-- uses: newest_product
WITH measured AS (
    SELECT coalesce(industry, 'Unknown') AS industry,
           unnest(['feature_adoption_score', 'api_calls_30d', 'data_volume_gb']) AS metric,
           unnest([feature_adoption_score, api_calls_30d, data_volume_gb]) AS figure
    FROM (SELECT DISTINCT account_id, email FROM crm_contacts)
    JOIN crm_accounts USING (account_id) JOIN newest_product ON user_email = email
)
SELECT industry, metric, list(figure ORDER BY figure) AS figures
FROM measured WHERE NOT isnan(figure) GROUP BY industry, metric
