-- uses: account_hosts, vendor_companies
SELECT account_id,
       CASE WHEN coalesce(trim(account_name, ' '), '') = ''
              OR coalesce(trim(company_name, ' '), '') = '' THEN 'missing'
            WHEN account_name = company_name THEN 'exact'
            WHEN a.name_key = v.name_key THEN 'normalised' ELSE 'different' END AS name_agreement,
       CASE WHEN number_of_employees > 0 THEN number_of_employees
            WHEN employee_count > 0 THEN employee_count END AS employees,
       CASE WHEN annual_revenue > 0 THEN annual_revenue
            WHEN annual_revenue_estimate > 0 THEN annual_revenue_estimate END AS revenue,
       CASE WHEN number_of_employees > 0 AND employee_count > 0
            THEN employee_count - number_of_employees END AS employee_gap,
       CASE WHEN annual_revenue > 0 AND annual_revenue_estimate > 0
            THEN annual_revenue_estimate - annual_revenue END AS revenue_gap
FROM account_hosts a JOIN vendor_companies v ON v.domain = host
