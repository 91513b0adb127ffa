-- uses: newest_web, newest_product
SELECT lower(trim(company_domain, ' ')) AS domain,
       count(*) FILTER (on_web) AS web_users,
       coalesce(sum(page_views_30d), 0)::BIGINT AS page_views,
       coalesce(sum(product_pages_viewed), 0)::BIGINT AS product_pages,
       coalesce(sum(demo_page_visits), 0)::BIGINT AS demo_visits,
       avg(avg_session_minutes) AS mean_session_minutes,
       max(last_visit_date) AS last_visit_date,
       count(*) FILTER (NOT on_web) AS product_users,
       avg(feature_adoption_score) AS mean_adoption,
       coalesce(sum(api_calls_30d), 0)::BIGINT AS api_calls,
       max(active_users) AS active_users,
       coalesce(sum(data_volume_gb), 0) AS data_volume_gb,
       max(last_login_date) AS last_login_date
FROM (SELECT *, true AS on_web FROM newest_web
      UNION ALL BY NAME
      SELECT *, false AS on_web FROM newest_product)
WHERE domain <> '' GROUP BY domain
