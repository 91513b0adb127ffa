-- uses: newest_web, newest_product, newest_vendor
WITH records AS (
    SELECT 'account' AS model_name, to_json(t) AS record, weight
    FROM (SELECT account_id, account_name, website, industry, number_of_employees, annual_revenue,
                 phone, 1 AS weight FROM crm_accounts UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'individual', to_json(t), weight
    FROM (SELECT contact_id AS individual_id, first_name, last_name, email AS contact_email, title,
                 account_id, 1 AS weight FROM crm_contacts UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'sales_order', to_json(t), weight
    FROM (SELECT opportunity_id AS sales_order_id, opportunity_name AS name, stage_name AS status,
                 amount AS total_amount, close_date, probability AS win_likelihood, account_id,
                 1 AS weight FROM crm_opportunities UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'case', to_json(t), weight
    FROM (SELECT case_id, subject, priority, status, origin, account_id,
                 contact_id AS individual_id, 1 AS weight FROM crm_cases
          UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'web_analytics', to_json(t), weight
    FROM (SELECT *, 1 AS weight FROM newest_web UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'product_usage', to_json(t), weight
    FROM (SELECT *, 1 AS weight FROM newest_product UNION ALL BY NAME SELECT 0 AS weight) t
    UNION ALL
    SELECT 'firmographic_enrichment', to_json(t), weight
    FROM (SELECT *, 1 AS weight FROM newest_vendor UNION ALL BY NAME SELECT 0 AS weight) t
), cells AS (
    SELECT *, json_extract_string(record, field_name) AS cell
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
    WHERE field_name NOT IN ('weight', 'record_id', 'snapshot_date', 'received_at')
)
SELECT model_name, field_name, sum(weight)::BIGINT AS row_count, count(cell) AS filled_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY model_name, field_name
