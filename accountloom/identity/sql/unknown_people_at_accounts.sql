-- uses: account_hosts
WITH seen AS (
    SELECT lower(trim(user_email, ' ')) AS email, true AS on_web, last_visit_date AS day
    FROM web_analytics
    UNION ALL
    SELECT lower(trim(user_email, ' ')), false, last_login_date FROM product_usage
), employers AS (
    SELECT host, min(account_id) AS account_id FROM account_hosts GROUP BY host
)
SELECT email, account_id, bool_or(on_web) AS in_web,
       bool_or(NOT on_web) AS in_product, max(day) AS last_seen_date
FROM seen
ANTI JOIN (SELECT lower(trim(email, ' ')) AS email FROM crm_contacts) USING (email)
JOIN employers ON host = string_split(email, '@')[-1]
WHERE email LIKE '%@%' AND email NOT LIKE 'info@%' AND email NOT LIKE 'support@%'
GROUP BY email, account_id
