-- uses: account_health_score
SELECT stage_name, count(*) AS deals, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM crm_opportunities JOIN account_health_score USING (account_id)
WHERE health_score < 40 AND stage_name NOT IN ('Closed Won', 'Closed Lost')
GROUP BY stage_name
