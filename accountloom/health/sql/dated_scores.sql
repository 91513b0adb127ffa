-- Each account's signals and scores on the four snapshot dates, and on all data (9999-12-31).
WITH days(score_date) AS (
    VALUES (DATE '2024-12-31'), (DATE '2025-01-30'), (DATE '2025-03-01'), (DATE '2025-03-31'),
           (DATE '9999-12-31')
), emails AS (
    SELECT DISTINCT account_id, email FROM crm_contacts WHERE trim(email, ' ') <> ''
), web_rows AS (
    SELECT * FROM web_analytics JOIN days ON snapshot_date <= score_date
    QUALIFY row_number() OVER (
        PARTITION BY user_email, score_date ORDER BY snapshot_date DESC, record_id DESC) = 1
), product_rows AS (
    SELECT * FROM product_usage JOIN days ON snapshot_date <= score_date
    QUALIFY row_number() OVER (
        PARTITION BY user_email, score_date ORDER BY snapshot_date DESC, record_id DESC) = 1
), web AS (
    SELECT account_id, score_date, count(*) AS web_users,
           avg(page_views_30d) AS mean_page_views, avg(demo_page_visits) AS mean_demo_visits,
           sum(page_views_30d) AS page_views, sum(demo_page_visits) AS demo_visits,
           max(demo_page_visits) AS most_demo_visits
    FROM emails JOIN web_rows ON email = user_email GROUP BY ALL
), product AS (
    SELECT account_id, score_date, count(*) AS product_users,
           avg(feature_adoption_score) AS mean_adoption, sum(api_calls_30d) AS api_calls,
           max(last_login_date) AS last_login_date, max(active_users) AS reported_users
    FROM emails JOIN product_rows ON email = user_email GROUP BY ALL
), support AS (
    SELECT account_id, score_date,
           count(*) FILTER (status <> 'Closed') AS open_cases,
           count(*) FILTER (status = 'Escalated') AS escalated_cases
    FROM crm_cases JOIN days ON created_at::DATE <= score_date GROUP BY ALL
), deals AS (
    SELECT account_id, score_date, count(*) AS open_deals, sum(amount) AS open_deal_amount,
           avg(probability) AS mean_open_probability
    FROM crm_opportunities JOIN days ON created_at::DATE <= score_date
    WHERE stage_name NOT IN ('Closed Won', 'Closed Lost') GROUP BY ALL
), signals AS (
    SELECT * REPLACE (
        coalesce(web_users, 0) AS web_users, coalesce(product_users, 0) AS product_users,
        coalesce(page_views, 0)::BIGINT AS page_views,
        coalesce(demo_visits, 0)::BIGINT AS demo_visits,
        coalesce(api_calls, 0)::BIGINT AS api_calls,
        coalesce(open_cases, 0) AS open_cases, coalesce(escalated_cases, 0) AS escalated_cases,
        coalesce(open_deals, 0) AS open_deals,
        coalesce(open_deal_amount, 0)::BIGINT AS open_deal_amount)
    FROM (SELECT *, unnest((SELECT list(score_date) FROM days)) AS score_date FROM crm_accounts)
    LEFT JOIN web USING (account_id, score_date)
    LEFT JOIN product USING (account_id, score_date)
    LEFT JOIN support USING (account_id, score_date)
    LEFT JOIN deals USING (account_id, score_date)
), unrounded AS (
    SELECT *, coalesce(mean_adoption, 0) AS a,
           50 * least(coalesce(mean_page_views, 0) / 500, 1)
               + 50 * least(coalesce(mean_demo_visits, 0) / 3, 1) AS w,
           greatest(0, 100 - 15 * open_cases - 25 * escalated_cases)::DOUBLE AS s,
           coalesce(mean_open_probability, 0) AS m
    FROM signals
)
SELECT *,
       floor(a + 0.5e0 + 1e-9)::INT AS product_adoption,
       floor(w + 0.5e0 + 1e-9)::INT AS web_engagement,
       floor(s + 0.5e0 + 1e-9)::INT AS support_health,
       floor(m + 0.5e0 + 1e-9)::INT AS deal_momentum,
       floor(0.4e0 * a + 0.2e0 * w + 0.2e0 * s + 0.2e0 * m + 0.5e0 + 1e-9)::INT AS health_score,
       CASE WHEN health_score < 40 THEN 'At Risk'
            WHEN health_score < 75 THEN 'Healthy' ELSE 'Upsell Ready' END AS band
FROM unrounded
