-- uses: account_hosts
SELECT account_id AS crm_account_id, account_name AS name, host AS domain, industry,
       number_of_employees AS employees
FROM account_hosts
