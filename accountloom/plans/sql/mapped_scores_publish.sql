-- uses: account_health_score, segment_publish
SELECT account_id, health_score, segment
FROM account_health_score LEFT JOIN segment_publish USING (account_id, health_score)
