-- uses: dated_scores, most_active_contact, contact_activity
WITH active AS (
    SELECT account_id, contact_id AS active_contact_id
    FROM most_active_contact WHERE DATE '2025-03-31' - last_login_date <= 14
), idle AS (
    SELECT account_id, contact_id AS idle_contact_id,
           (DATE '2025-03-31' - last_login_date)::INT AS days_idle
    FROM contact_activity WHERE days_idle > 14
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY days_idle DESC, contact_id) = 1
), views AS (
    SELECT user_email AS email, count(DISTINCT event_id) AS competitor_views FROM activity_events
    WHERE event_type = 'page_view' AND starts_with(page_path, '/compare')
      AND event_time::DATE BETWEEN '2025-03-25' AND '2025-03-31' AND trim(user_email, ' ') <> ''
    GROUP BY ALL
), comparing AS (
    SELECT account_id, contact_id AS comparing_contact_id, competitor_views
    FROM crm_contacts JOIN views USING (email)
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY competitor_views DESC, contact_id) = 1
), waiting AS (
    SELECT account_id, case_id AS escalated_case_id,
           (DATE '2025-03-31' - created_at::DATE)::INT AS case_days, contact_id AS case_contact_id
    FROM crm_cases WHERE status = 'Escalated'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at, case_id) = 1
), trend AS (
    SELECT account_id, n.health_score, b.health_score AS score_last_quarter,
           n.product_adoption, b.product_adoption AS adoption_last_quarter,
           n.web_engagement, b.web_engagement AS web_last_quarter
    FROM dated_scores n JOIN dated_scores b USING (account_id)
    WHERE n.score_date = '2025-03-31' AND b.score_date = '2024-12-31'
)
SELECT * FROM trend
LEFT JOIN active USING (account_id) LEFT JOIN idle USING (account_id)
LEFT JOIN comparing USING (account_id) LEFT JOIN waiting USING (account_id)
