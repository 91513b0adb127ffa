-- uses: contact_activity
SELECT a.account_id, contact_id, a.email, title, last_login_date, api_calls_30d, page_views_30d
FROM contact_activity a JOIN crm_contacts USING (contact_id)
WHERE a.account_id IN (SELECT account_id FROM crm_accounts)
QUALIFY row_number() OVER (
    PARTITION BY a.account_id
    ORDER BY last_login_date DESC NULLS LAST, api_calls_30d DESC NULLS LAST,
             page_views_30d DESC NULLS LAST, contact_id) = 1
