SELECT source_name, snapshot_date, count(*) AS records,
       count(DISTINCT user_email) FILTER (trim(user_email, ' ') <> '') AS emails,
       count(*) FILTER (received_at::DATE > snapshot_date + 1) AS late_records
FROM (SELECT 'web' AS source_name, * FROM web_analytics
      UNION BY NAME
      SELECT 'product' AS source_name, * FROM product_usage)
GROUP BY source_name, snapshot_date
