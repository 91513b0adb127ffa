WITH facts AS (
    SELECT account_id AS record_id,
           unnest(['industry', 'annual_revenue', 'number_of_employees']) AS field_name,
           unnest([industry, annual_revenue::VARCHAR, number_of_employees::VARCHAR]) AS actual_value
    FROM crm_accounts
    UNION ALL
    SELECT opportunity_id, unnest(['stage_name', 'amount']), unnest([stage_name, amount::VARCHAR])
    FROM crm_opportunities
    UNION ALL
    SELECT case_id, 'status', status FROM crm_cases
), claims AS (
    SELECT response_id, unnest(citations) AS citation,
           generate_subscripts(citations, 1)::INT AS citation_no
    FROM agent_responses
)
SELECT response_id, citation_no,
       CASE WHEN coalesce(citation.field_name, '') NOT IN (
                'industry', 'annual_revenue', 'number_of_employees', 'stage_name', 'amount',
                'status') THEN 'unknown_field'
            WHEN f.record_id IS NULL THEN 'unknown_record'
            WHEN citation.cited_value IS NOT DISTINCT FROM actual_value THEN 'grounded'
            ELSE 'mismatch' END AS verdict,
       actual_value
FROM claims
LEFT JOIN facts f ON f.record_id = citation.record_id AND f.field_name = citation.field_name
UNION ALL
SELECT response_id, 0, 'uncited', NULL FROM agent_responses WHERE coalesce(len(citations), 0) = 0
