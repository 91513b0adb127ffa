-- uses: account_hosts, signal_trend
WITH views AS (
    SELECT DISTINCT event_id, lower(trim(company_domain, ' ')) AS host, page_path,
           event_time::DATE AS day
    FROM activity_events WHERE event_type = 'page_view'
), research AS (
    SELECT account_id,
           count(*) FILTER (page_path LIKE '/compare%'
               AND day BETWEEN '2025-03-25' AND '2025-03-31') AS competitor_views,
           count(*) FILTER (page_path LIKE '/pricing%'
               AND day BETWEEN '2025-01-31' AND '2025-03-31') = 0 AS pricing_quiet
    FROM account_hosts LEFT JOIN views USING (host) GROUP BY account_id
)
SELECT account_id, adoption_change, competitor_views, escalated_cases, pricing_quiet,
       coalesce(adoption_change < 0, false)::INT + (competitor_views > 0)::INT
           + (escalated_cases > 0)::INT AS signals,
       signals = 3 AS imminent
FROM research JOIN signal_trend USING (account_id) JOIN current_scores USING (account_id)
WHERE signals > 0
