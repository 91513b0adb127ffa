WITH records AS (
    SELECT 'crm_accounts' AS source, account_id AS record_id, account_id FROM crm_accounts
    UNION ALL SELECT 'crm_opportunities', opportunity_id, account_id FROM crm_opportunities
    UNION ALL SELECT 'crm_cases', case_id, account_id FROM crm_cases
), touches AS (
    SELECT response_id, reader_id, account_id, NULL AS source FROM agent_responses
    UNION ALL
    SELECT response_id, reader_id, account_id, source
    FROM (SELECT response_id, reader_id, unnest(citations) AS citation FROM agent_responses)
    JOIN records ON record_id = citation.record_id
)
SELECT response_id, reader_id,
       list_sort(list_distinct(list(source))) AS sources,
       count(DISTINCT account_id) AS accounts_touched,
       count(DISTINCT account_id) FILTER (is_granted IS NULL) AS accounts_denied,
       accounts_denied > 0 AS violation
FROM touches
LEFT JOIN (SELECT DISTINCT reader_id, account_id, true AS is_granted FROM account_grants)
    USING (reader_id, account_id)
GROUP BY response_id, reader_id
