WITH people AS (
    SELECT lower(trim(user_email, ' ')) AS email,
           min(event_time) AS first_seen, max(event_time) AS last_seen,
           count(DISTINCT event_id) FILTER (channel = 'web') AS web_events,
           count(DISTINCT event_id) FILTER (channel = 'product') AS product_events
    FROM activity_events
    WHERE email LIKE '%@%' AND email NOT LIKE 'info@%' AND email NOT LIKE 'support@%'
    GROUP BY email
)
SELECT p.email, contact_id, account_id, first_seen, last_seen, web_events, product_events
FROM people p LEFT JOIN crm_contacts c ON lower(trim(c.email, ' ')) = p.email
QUALIFY row_number() OVER (PARTITION BY p.email ORDER BY contact_id) = 1
