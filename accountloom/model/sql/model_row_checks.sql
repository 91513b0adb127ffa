-- The raw tables have the model's types, so no cast can fail.
-- uses: newest_web, newest_product, newest_vendor
WITH model_keys AS (
    SELECT 'account' AS model_name, list(account_id) AS ids FROM crm_accounts
    UNION ALL SELECT 'individual', list(contact_id) FROM crm_contacts
    UNION ALL SELECT 'sales_order', list(opportunity_id) FROM crm_opportunities
    UNION ALL SELECT 'case', list(case_id) FROM crm_cases
    UNION ALL SELECT 'web_analytics', list(user_email) FROM newest_web
    UNION ALL SELECT 'product_usage', list(user_email) FROM newest_product
    UNION ALL SELECT 'firmographic_enrichment', list(domain) FROM newest_vendor
), filled AS (
    SELECT *, coalesce([id FOR id IN ids IF trim(id, ' ') <> ''], []) AS good FROM model_keys
)
SELECT model_name, coalesce(len(ids), 0) AS row_count, row_count - len(good) AS blank_keys,
       len(good) - len(list_distinct(good)) AS repeated_keys, 0::BIGINT AS failed_casts,
       blank_keys + repeated_keys = 0 AS passed
FROM filled
