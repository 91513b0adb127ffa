-- uses: parties
WITH wanted AS (
    SELECT contact_id, email, unnest(['web', 'product']) AS source_name FROM crm_contacts
)
SELECT source_name, 'contact_not_in_source' AS gap_type, contact_id AS record_key,
       EXISTS (SELECT 1 FROM parties p WHERE p.source_name = w.source_name
               AND lower(trim(p.email, ' ')) = lower(trim(w.email, ' '))) AS fixable
FROM wanted w ANTI JOIN parties USING (source_name, email)
UNION ALL
SELECT source_name, 'email_not_in_crm', email,
       EXISTS (SELECT 1 FROM crm_contacts c
               WHERE lower(trim(c.email, ' ')) = lower(trim(p.email, ' ')))
FROM parties p ANTI JOIN crm_contacts USING (email)
WHERE source_name <> 'crm'
