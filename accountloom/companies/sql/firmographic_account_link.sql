-- uses: account_hosts, vendor_companies
SELECT account_id, host AS domain, record_id IS NOT NULL AS linked,
       company_name, employee_count, annual_revenue_estimate, funding_stage, tech_stack_tags
FROM account_hosts LEFT JOIN vendor_companies v ON v.domain = host
