-- The person of every party, for the contacts of the extract and for the updated contacts.
-- uses: parties, contact_profile_upsert
WITH RECURSIVE members AS (
    SELECT 'extract' AS state, party_id, email, phone FROM parties
    UNION ALL
    SELECT 'updated', party_id, email, phone FROM parties WHERE source_name <> 'crm'
    UNION ALL
    SELECT 'updated', 'crm:' || contact_id, email, phone FROM contact_profile_upsert
), held AS (
    SELECT state, party_id, lower(trim(email, ' ')) AS match_key FROM members
    WHERE match_key LIKE '%@%' AND match_key NOT LIKE 'info@%' AND match_key NOT LIKE 'support@%'
    UNION ALL
    SELECT state, party_id, regexp_replace(phone, '[^0-9]', '', 'g') AS match_key FROM members
    WHERE length(match_key) >= 7
), usable AS (
    SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY state, match_key) <= 10
), edges AS (
    SELECT DISTINCT state, a.party_id AS here, b.party_id AS there
    FROM usable a JOIN usable b USING (state, match_key)
), reached AS (
    SELECT state, party_id, party_id AS here FROM members
    UNION
    SELECT state, party_id, there FROM reached JOIN edges USING (state, here)
)
SELECT state, party_id, min(here) AS unified_id FROM reached GROUP BY state, party_id
