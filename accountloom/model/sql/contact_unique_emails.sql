-- uses: account_hosts
WITH numbered AS (
    SELECT contact_id, account_id, host,
           lower(trim(first_name, ' ')) || '.' || lower(trim(last_name, ' ')) AS mailbox,
           row_number() OVER (PARTITION BY account_id, mailbox ORDER BY contact_id) AS holder
    FROM crm_contacts JOIN account_hosts USING (account_id)
    WHERE host IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
)
SELECT contact_id, account_id,
       mailbox || CASE WHEN holder > 1 THEN holder::VARCHAR ELSE '' END || '@' || host
           AS built_email
FROM numbered
