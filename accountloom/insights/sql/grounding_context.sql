-- uses: account_briefing
WITH shown AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, 'unknown') AS "\0" FROM account_briefing
)
SELECT account_id,
       concat_ws(chr(10),
           'Account: ' || b.account_name,
           'Industry: ' || b.industry,
           'Health Score: ' || b.health_score || '/100',
           'Segment: ' || b.segment,
           'Firmographic: ' || b.funding_stage || ', ' || b.employee_count || ' employees',
           'Web: ' || b.page_views || ' page views, ' || b.demo_visits || ' demo visits',
           'Product: adoption score ' || b.product_adoption || ', ' || b.api_calls || ' API calls',
           'Last Login: ' || b.last_login_date,
           'Open Cases: ' || b.open_cases || ' (' || b.escalated_cases || ' escalated)',
           'Deals: ' || b.open_deals || ' open, total value ' || b.open_deal_amount
       ) AS context_text,
       list_filter([
           'crm_accounts',
           CASE WHEN account_id IN (SELECT account_id FROM crm_cases) THEN 'crm_cases' END,
           CASE WHEN account_id IN (SELECT account_id FROM crm_contacts) THEN 'crm_contacts' END,
           CASE WHEN account_id IN (SELECT account_id FROM crm_opportunities)
                THEN 'crm_opportunities' END,
           CASE WHEN linked THEN 'firmographic_enrichment' END,
           CASE WHEN product_users > 0 THEN 'product_usage' END,
           CASE WHEN web_users > 0 THEN 'web_analytics' END
       ], lambda name: name IS NOT NULL) AS sources
FROM shown b
JOIN current_scores USING (account_id) JOIN firmographic_account_link USING (account_id)
