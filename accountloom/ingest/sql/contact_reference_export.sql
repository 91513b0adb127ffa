-- uses: account_hosts
SELECT contact_id, email, first_name, last_name, title, department,
       CASE WHEN a.account_id IS NULL THEN '' ELSE a.account_name END AS account_name,
       CASE WHEN a.account_id IS NULL THEN '' ELSE host END AS domain,
       c.account_id AS crm_account_id
FROM crm_contacts c LEFT JOIN account_hosts a ON a.account_id = c.account_id
