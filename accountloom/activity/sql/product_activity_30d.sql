WITH users AS (
    SELECT user_email,
           any_value(nullif(lower(trim(company_domain, ' ')), '')
                     ORDER BY event_time DESC, event_id DESC) AS domain,
           max(event_time::DATE) FILTER (event_type = 'login') AS last_login_date,
           count(*) FILTER (is_recent AND event_type = 'login') AS logins_30d,
           coalesce(sum(api_calls) FILTER (is_recent AND event_type = 'api_call'), 0)::BIGINT
               AS api_calls_30d,
           count(DISTINCT feature) FILTER (is_recent) AS features_used_30d
    FROM (SELECT DISTINCT *, event_time::DATE >= '2025-03-02' AS is_recent FROM activity_events
          WHERE channel = 'product' AND trim(user_email, ' ') <> ''
            AND event_time::DATE <= '2025-03-31')
    GROUP BY user_email
)
SELECT *, CASE WHEN domain IS NOT NULL
               THEN count(*) FILTER (logins_30d > 0) OVER (PARTITION BY domain) END AS active_users
FROM users
