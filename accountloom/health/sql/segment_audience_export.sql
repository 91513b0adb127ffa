-- uses: segment_publish
SELECT segment, address AS email, min(contact_id) AS contact_id,
       arg_min(account_id, contact_id) AS account_id
FROM (SELECT *, lower(trim(email, ' ')) AS address FROM crm_contacts)
JOIN segment_publish USING (account_id)
WHERE address LIKE '%@%' AND address NOT LIKE 'info@%' AND address NOT LIKE 'support@%'
GROUP BY segment, address
