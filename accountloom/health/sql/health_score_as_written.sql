-- Really joins contacts, cases and deals first, and lets the aggregates see the repeated rows.
-- uses: account_activity_drilldown, newest_web, current_scores
WITH flat AS (
    SELECT d.account_id,
           coalesce(avg(d.feature_adoption_score), 0) AS a,
           50 * least(avg(d.page_views_30d) / 500, 1)
               + 50 * least(avg(w.demo_page_visits) / 3, 1) AS w,
           greatest(0, 100 - 15 * count(*) FILTER (status <> 'Closed')
                           - 25 * count(*) FILTER (status = 'Escalated'))::DOUBLE AS s,
           coalesce(avg(probability) FILTER (stage_name NOT IN ('Closed Won', 'Closed Lost')), 0)
               AS m
    FROM account_activity_drilldown d
    LEFT JOIN crm_contacts c USING (contact_id)
    LEFT JOIN newest_web w ON w.user_email = c.email
    GROUP BY d.account_id
)
SELECT account_id, account_name, industry,
       floor(f.a + 0.5e0 + 1e-9)::INT AS product_adoption,
       floor(f.w + 0.5e0 + 1e-9)::INT AS web_engagement,
       floor(f.s + 0.5e0 + 1e-9)::INT AS support_health,
       floor(f.m + 0.5e0 + 1e-9)::INT AS deal_momentum,
       floor(0.4e0 * f.a + 0.2e0 * f.w + 0.2e0 * f.s + 0.2e0 * f.m + 0.5e0 + 1e-9)::INT
           AS health_score,
       documented.health_score AS documented_score
FROM flat f JOIN current_scores documented USING (account_id)
