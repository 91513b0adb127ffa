-- uses: current_scores, newest_web, newest_product
WITH users AS (
    SELECT DISTINCT account_id, email AS user_email FROM crm_contacts WHERE trim(email, ' ') <> ''
), web AS (
    SELECT * FROM web_analytics WHERE received_at < '2025-04-02'
    QUALIFY row_number() OVER (
        PARTITION BY user_email ORDER BY snapshot_date DESC, record_id DESC) = 1
), product AS (
    SELECT * FROM product_usage WHERE received_at < '2025-04-02'
    QUALIFY row_number() OVER (
        PARTITION BY user_email ORDER BY snapshot_date DESC, record_id DESC) = 1
), points AS (
    SELECT account_id,
           0.4e0 * coalesce(avg(feature_adoption_score), 0)
               + 10 * least(coalesce(avg(page_views_30d), 0) / 500, 1)
               + 10 * least(coalesce(avg(demo_page_visits), 0) / 3, 1) AS points
    FROM users LEFT JOIN web USING (user_email) LEFT JOIN product USING (user_email) GROUP BY ALL
    UNION ALL
    SELECT account_id, -least(sum(if(status = 'Escalated', 8, 3)), 20) FROM crm_cases
    WHERE status <> 'Closed' AND created_at < '2025-04-02' GROUP BY ALL
    UNION ALL
    SELECT account_id, 0.2e0 * avg(probability) FROM crm_opportunities
    WHERE stage_name NOT IN ('Closed Won', 'Closed Lost') AND created_at < '2025-04-02' GROUP BY ALL
    UNION ALL
    SELECT account_id, 20 FROM crm_accounts
), stored AS (
    SELECT account_id, floor(sum(points) + 0.5e0 + 1e-9)::INT AS stored_score
    FROM points GROUP BY ALL
), missed AS (
    SELECT account_id, count(*) AS records, min(received_at) AS stale_since
    FROM (
        SELECT account_id, received_at FROM users JOIN newest_web USING (user_email)
        UNION ALL SELECT account_id, received_at FROM users JOIN newest_product USING (user_email)
        UNION ALL SELECT account_id, created_at FROM crm_cases
        UNION ALL SELECT account_id, created_at FROM crm_opportunities
    ) WHERE received_at >= '2025-04-02' GROUP BY ALL
)
SELECT account_id, records IS NOT NULL AS stale, coalesce(records, 0) AS missed_records,
       stale_since, stored_score, health_score AS current_score,
       (stored_score < 40) <> (health_score < 40) OR (stored_score < 75) <> (health_score < 75)
           AS band_changed
FROM current_scores JOIN stored USING (account_id) LEFT JOIN missed USING (account_id)
