-- uses: contact_activity
SELECT account_id, c.contact_id, case_id, opportunity_id,
       page_views_30d, feature_adoption_score, status, stage_name, probability
FROM crm_accounts
LEFT JOIN contact_activity c USING (account_id)
LEFT JOIN crm_cases USING (account_id)
LEFT JOIN crm_opportunities USING (account_id)
