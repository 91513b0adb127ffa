SELECT account_id, (place - 1) // 200 + 1 AS page_no,
       list(contact_id ORDER BY contact_id) AS contact_ids, count(*) AS contact_count
FROM (SELECT account_id, contact_id,
             row_number() OVER (PARTITION BY account_id ORDER BY contact_id) AS place
      FROM crm_accounts JOIN crm_contacts USING (account_id))
GROUP BY account_id, page_no
