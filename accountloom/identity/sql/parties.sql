-- Every contact, and every exact non-blank email of each feed.
SELECT 'crm:' || contact_id AS party_id, 'crm' AS source_name, contact_id, email, phone
FROM crm_contacts
UNION
SELECT 'web:' || user_email, 'web', NULL, user_email, NULL
FROM web_analytics WHERE trim(user_email, ' ') <> ''
UNION
SELECT 'product:' || user_email, 'product', NULL, user_email, NULL
FROM product_usage WHERE trim(user_email, ' ') <> ''
