-- uses: vendor_companies
SELECT domain, company_name, employee_count, annual_revenue_estimate, funding_stage,
       tech_stack_tags, snapshot_date, record_id
FROM vendor_companies
