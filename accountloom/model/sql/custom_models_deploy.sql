-- The outcome in an empty store.
-- uses: newest_web, newest_product, newest_vendor
SELECT model_name, 'created' AS outcome, []::VARCHAR[] AS mismatches, row_count, true AS passed
FROM (SELECT 'web_engagement' AS model_name, count(*) AS row_count FROM newest_web
      UNION ALL SELECT 'product_telemetry', count(*) FROM newest_product
      UNION ALL SELECT 'firmographic_data', count(*) FROM newest_vendor)
