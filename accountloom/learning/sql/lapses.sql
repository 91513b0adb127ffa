-- The accounts that churn_risk_model is judged on, with their true outcome.
WITH active AS (
    SELECT DISTINCT account_id, snapshot_date
    FROM crm_accounts JOIN crm_contacts USING (account_id) JOIN product_usage ON user_email = email
    WHERE trim(email, ' ') <> '' AND last_login_date >= snapshot_date - 14
)
SELECT account_id,
       account_id NOT IN (SELECT account_id FROM active WHERE snapshot_date = '2025-03-31')
           AS lapsed
FROM active WHERE snapshot_date = '2025-03-01'
