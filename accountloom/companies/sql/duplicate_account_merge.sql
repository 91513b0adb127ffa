-- uses: duplicate_account_clusters, newest_web, newest_product
WITH merged AS (
    SELECT cluster_id, count(*) AS merged_accounts,
           arg_min(account_name, account_id) FILTER (trim(account_name, ' ') <> '') AS account_name,
           arg_min(website, account_id) FILTER (trim(website, ' ') <> '') AS website,
           arg_min(industry, account_id) FILTER (trim(industry, ' ') <> '') AS industry,
           arg_min(phone, account_id) FILTER (trim(phone, ' ') <> '') AS phone,
           arg_min(number_of_employees, account_id) FILTER (number_of_employees > 0)
               AS number_of_employees,
           arg_min(annual_revenue, account_id) FILTER (annual_revenue > 0) AS annual_revenue
    FROM crm_accounts JOIN duplicate_account_clusters USING (account_id) GROUP BY cluster_id
), users AS (
    SELECT cluster_id, email AS user_email, count(*) AS holders
    FROM crm_contacts JOIN duplicate_account_clusters USING (account_id) GROUP BY ALL
), usage AS (
    SELECT cluster_id, sum(holders) AS contacts,
           0.4e0 * coalesce(avg(feature_adoption_score), 0)
               + 10 * least(coalesce(avg(page_views_30d), 0) / 500, 1)
               + 10 * least(coalesce(avg(demo_page_visits), 0) / 3, 1) AS usage_points
    FROM users LEFT JOIN newest_web USING (user_email) LEFT JOIN newest_product USING (user_email)
    GROUP BY cluster_id
), support AS (
    SELECT cluster_id, count(*) AS cases,
           3 * count(*) FILTER (status <> 'Closed') + 5 * count(*) FILTER (status = 'Escalated')
               AS penalty
    FROM crm_cases JOIN duplicate_account_clusters USING (account_id) GROUP BY cluster_id
), deals AS (
    SELECT cluster_id, count(*) AS opportunities,
           avg(probability) FILTER (stage_name NOT IN ('Closed Won', 'Closed Lost')) AS momentum
    FROM crm_opportunities JOIN duplicate_account_clusters USING (account_id) GROUP BY cluster_id
)
SELECT cluster_id AS account_id, merged.* EXCLUDE cluster_id,
       coalesce(contacts, 0)::BIGINT AS contacts, coalesce(opportunities, 0) AS opportunities,
       coalesce(cases, 0) AS cases,
       floor(coalesce(usage_points, 0) + greatest(20 - coalesce(penalty, 0), 0)
             + 0.2e0 * coalesce(momentum, 0) + 0.5e0 + 1e-9)::INT AS health_score
FROM merged LEFT JOIN usage USING (cluster_id)
LEFT JOIN support USING (cluster_id) LEFT JOIN deals USING (cluster_id)
