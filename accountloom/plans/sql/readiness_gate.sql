-- uses: account_health_score
SELECT (SELECT count(*) FROM crm_accounts) AS accounts,
       (SELECT count(*) FROM crm_contacts) AS individuals,
       (SELECT count(*) FROM crm_opportunities) AS sales_orders,
       (SELECT count(*) FROM crm_cases) AS cases,
       (SELECT count(*) FROM crm_contacts WHERE trim(email, ' ') <> '') AS contact_point_emails,
       count(*) AS score_rows, min(health_score) AS min_score, max(health_score) AS max_score,
       coalesce(list(account_id ORDER BY account_id)[:5], []) AS sample_account_ids,
       coalesce(list(health_score ORDER BY account_id)[:5], []) AS sample_scores,
       count(*) >= 25 AS passed,
       NOT EXISTS (SELECT 1 FROM web_analytics WHERE snapshot_date >= '2025-03-31')
           OR NOT EXISTS (SELECT 1 FROM product_usage WHERE snapshot_date >= '2025-03-31') AS stale
FROM account_health_score
