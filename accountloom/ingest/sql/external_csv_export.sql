-- uses: newest_vendor
SELECT nullif(company_name, '') AS company_name, domain, employee_count, annual_revenue_estimate,
       nullif(funding_stage, '') AS funding_stage, nullif(tech_stack_tags, '') AS tech_stack_tags
FROM newest_vendor
