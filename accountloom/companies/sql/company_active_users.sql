-- uses: newest_product
SELECT user_email, nullif(lower(trim(company_domain, ' ')), '') AS domain,
       CASE WHEN domain IS NOT NULL THEN count(*) OVER (PARTITION BY domain) END AS counted_users,
       active_users AS reported_users
FROM newest_product
