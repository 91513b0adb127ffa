WITH rights AS (
    SELECT reader_id, account_id, flatten(list(coalesce(readable_fields, []))) AS opened
    FROM account_grants GROUP BY reader_id, account_id
), deals AS (
    SELECT account_id, sum(amount)::BIGINT AS amount FROM crm_opportunities
    WHERE stage_name NOT IN ('Closed Won', 'Closed Lost') GROUP BY account_id
)
SELECT reader_id, account_id, account_name,
       CASE WHEN list_contains(opened, 'industry') THEN industry END AS industry,
       CASE WHEN list_contains(opened, 'annual_revenue') THEN annual_revenue END AS annual_revenue,
       CASE WHEN list_contains(opened, 'phone') THEN phone END AS phone,
       CASE WHEN list_contains(opened, 'open_deal_amount') THEN coalesce(amount, 0) END
           AS open_deal_amount
FROM rights JOIN crm_accounts USING (account_id) LEFT JOIN deals USING (account_id)
