-- uses: parties
SELECT coalesce(contact_id || '_email', email || '_' || source_name) AS contact_point_id,
       party_id, source_name, email
FROM parties WHERE trim(email, ' ') <> ''
