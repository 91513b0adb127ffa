-- uses: contact_points
SELECT * FROM contact_points
WHERE lower(trim(email, ' ')) NOT LIKE 'info@%' AND lower(trim(email, ' ')) NOT LIKE 'support@%'
