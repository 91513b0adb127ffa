WITH deliveries AS (
    SELECT 'web_analytics' AS table_name, record_id, snapshot_date, user_email AS feed_key,
           least(page_views_30d, product_pages_viewed, demo_page_visits, avg_session_minutes) < 0
               OR isnan(avg_session_minutes) AS is_out_of_range,
           last_visit_date > snapshot_date AS is_future
    FROM web_analytics
    UNION ALL
    SELECT 'product_usage', record_id, snapshot_date, user_email,
           least(feature_adoption_score, api_calls_30d, active_users, data_volume_gb) < 0
               OR isnan(data_volume_gb) OR feature_adoption_score > 100,
           last_login_date > snapshot_date
    FROM product_usage
    UNION ALL
    SELECT 'firmographic_enrichment', record_id, snapshot_date, domain,
           least(employee_count, annual_revenue_estimate) < 0, false
    FROM firmographic_enrichment
), marked AS (
    SELECT *, coalesce(trim(feed_key, ' ') <> '', false) AS has_key FROM deliveries
)
SELECT table_name, count(record_id) AS row_count,
       row_count - count(DISTINCT record_id) AS redelivered,
       count(DISTINCT record_id) FILTER (NOT has_key) AS blank_keys,
       count(DISTINCT record_id) FILTER (has_key)
           - count(DISTINCT (feed_key, snapshot_date)) FILTER (has_key) AS repeated_keys,
       count(DISTINCT record_id) FILTER (is_out_of_range) AS out_of_range,
       count(DISTINCT record_id) FILTER (is_future) AS future_dates
FROM (VALUES ('web_analytics'), ('product_usage'), ('firmographic_enrichment')) feeds(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
