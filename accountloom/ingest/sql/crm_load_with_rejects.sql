WITH accounts AS (
    SELECT account_id, coalesce(trim(account_name, ' ') <> '', false) AS is_loaded
    FROM crm_accounts
), contacts AS (
    SELECT contact_id, CASE WHEN coalesce(trim(last_name, ' '), '') = '' THEN 'missing_field'
                            WHEN is_loaded IS NULL THEN 'unknown_account'
                            WHEN NOT is_loaded THEN 'rejected_account' END AS reason
    FROM crm_contacts LEFT JOIN accounts USING (account_id)
), outcomes AS (
    SELECT 'account' AS object_type, account_id AS record_id,
           CASE WHEN NOT is_loaded THEN 'missing_field' END AS reason
    FROM accounts
    UNION ALL
    SELECT 'contact', contact_id, reason FROM contacts
    UNION ALL
    SELECT 'opportunity', opportunity_id,
           CASE WHEN coalesce(trim(opportunity_name, ' '), '') = '' OR close_date IS NULL
                  OR coalesce(trim(stage_name, ' '), '') = '' THEN 'missing_field'
                WHEN is_loaded IS NULL THEN 'unknown_account'
                WHEN NOT is_loaded THEN 'rejected_account' END
    FROM crm_opportunities LEFT JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'case', case_id,
           CASE WHEN is_loaded IS NULL THEN 'unknown_account'
                WHEN NOT is_loaded THEN 'rejected_account'
                WHEN contact_id IS NOT NULL
                 AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE reason IS NULL)
                THEN 'bad_contact' END
    FROM crm_cases LEFT JOIN accounts USING (account_id)
)
SELECT object_type, record_id, reason IS NULL AS accepted, reason FROM outcomes
