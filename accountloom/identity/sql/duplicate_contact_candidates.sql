-- Compares every two contacts of an account. DuckDB measures edit distance in bytes, so each
-- character that occurs is first given a one-byte stand-in.
WITH named AS (
    SELECT contact_id, account_id, nullif(lower(trim(email, ' ')), '') AS email,
           lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS full_name
    FROM crm_contacts WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), alphabet AS (
    SELECT letter, chr(row_number() OVER (ORDER BY letter)::INT) AS stand_in
    FROM (SELECT DISTINCT unnest(regexp_extract_all(full_name, '(?s).')) AS letter FROM named)
), coded AS (
    SELECT *, translate(full_name,
                        (SELECT string_agg(letter, '' ORDER BY letter) FROM alphabet),
                        (SELECT string_agg(stand_in, '' ORDER BY letter) FROM alphabet)) AS code
    FROM named
)
SELECT c.contact_id, account_id, earlier.contact_id AS duplicate_of,
       levenshtein(c.code, earlier.code)::INT AS distance,
       coalesce(c.email = earlier.email, false) AS same_email
FROM coded c JOIN coded earlier USING (account_id)
WHERE earlier.contact_id < c.contact_id AND distance <= 1
QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY distance, earlier.contact_id) = 1
