SELECT account_id, list(contact_id ORDER BY contact_id) AS contact_ids, count(*) AS contact_count
FROM crm_accounts JOIN crm_contacts USING (account_id) GROUP BY account_id
