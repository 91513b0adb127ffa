WITH feeds AS (
    SELECT 'web' AS source_name, snapshot_date, record_id, user_email FROM web_analytics
    UNION ALL
    SELECT 'product', snapshot_date, record_id, user_email FROM product_usage
), rates AS (
    SELECT source_name, snapshot_date, count(DISTINCT record_id) AS records,
           count(DISTINCT user_email) FILTER (trim(user_email, ' ') <> '') AS emails,
           count(DISTINCT email) FILTER (trim(email, ' ') <> '') AS matched,
           CASE WHEN emails = 0 THEN 0 ELSE 100 * matched // emails END::INT AS match_pct
    FROM feeds LEFT JOIN (SELECT DISTINCT email FROM crm_contacts) ON email = user_email
    GROUP BY source_name, snapshot_date
)
SELECT *, matched = 0 AS zero_matches,
       coalesce(match_pct + 5 <= lag(match_pct) OVER (
           PARTITION BY source_name ORDER BY snapshot_date), false) AS rate_dropped
FROM rates
