-- uses: identity_resolution_ruleset, current_scores
WITH people AS (
    SELECT DISTINCT account_id, unified_id
    FROM crm_contacts JOIN identity_resolution_ruleset ON party_id = 'crm:' || contact_id
), web AS (
    SELECT * FROM web_analytics JOIN identity_resolution_ruleset ON party_id = 'web:' || user_email
    QUALIFY row_number() OVER (
        PARTITION BY unified_id ORDER BY snapshot_date DESC, record_id DESC) = 1
), product AS (
    SELECT * FROM product_usage
    JOIN identity_resolution_ruleset ON party_id = 'product:' || user_email
    QUALIFY row_number() OVER (
        PARTITION BY unified_id ORDER BY snapshot_date DESC, record_id DESC) = 1
), usage AS (
    SELECT account_id, count(unified_id) AS people,
           coalesce(avg(feature_adoption_score), 0) AS a,
           50 * least(coalesce(avg(page_views_30d), 0) / 500, 1)
               + 50 * least(coalesce(avg(demo_page_visits), 0) / 3, 1) AS w
    FROM crm_accounts LEFT JOIN people USING (account_id)
    LEFT JOIN web USING (unified_id) LEFT JOIN product USING (unified_id)
    GROUP BY account_id
)
SELECT account_id, people,
       floor(u.a + 0.5e0 + 1e-9)::INT AS product_adoption,
       floor(u.w + 0.5e0 + 1e-9)::INT AS web_engagement,
       floor(0.4e0 * u.a + 0.2e0 * u.w + 0.2e0 * e.s + 0.2e0 * e.m + 0.5e0 + 1e-9)::INT
           AS health_score,
       e.health_score AS exact_score
FROM usage u JOIN current_scores e USING (account_id)
