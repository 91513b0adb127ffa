-- The scores over all feed rows and the winning contact versions.
-- uses: contact_profile_upsert, newest_web, newest_product, current_scores
WITH usage AS (
    SELECT account_id, coalesce(avg(feature_adoption_score), 0) AS a,
           50 * least(coalesce(avg(page_views_30d), 0) / 500, 1)
               + 50 * least(coalesce(avg(demo_page_visits), 0) / 3, 1) AS w
    FROM crm_accounts
    LEFT JOIN (SELECT DISTINCT account_id, email AS user_email FROM contact_profile_upsert)
        USING (account_id)
    LEFT JOIN newest_web USING (user_email) LEFT JOIN newest_product USING (user_email)
    GROUP BY account_id
)
SELECT account_id,
       floor(u.a + 0.5e0 + 1e-9)::INT AS product_adoption,
       floor(u.w + 0.5e0 + 1e-9)::INT AS web_engagement,
       support_health, deal_momentum,
       floor(0.4e0 * u.a + 0.2e0 * u.w + 0.2e0 * c.s + 0.2e0 * c.m + 0.5e0 + 1e-9)::INT
           AS health_score
FROM usage u JOIN current_scores c USING (account_id)
