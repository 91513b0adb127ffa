SELECT contact_id, account_id, first_name, last_name, title, email, phone, department, modified_at,
       CASE WHEN contact_id NOT IN (SELECT contact_id FROM crm_contacts) THEN 'inserted'
            WHEN update_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT * FROM crm_contacts UNION ALL BY NAME SELECT * FROM crm_contact_updates)
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY modified_at DESC, update_id DESC NULLS LAST) = 1
