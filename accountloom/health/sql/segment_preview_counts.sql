-- uses: current_scores
SELECT segment, count(account_id) AS accounts
FROM (VALUES ('At Risk'), ('Healthy'), ('Upsell Ready')) bands(segment)
LEFT JOIN current_scores ON band = segment
GROUP BY segment
