-- uses: parties
WITH RECURSIVE versions AS (
    SELECT party_id, email, phone FROM parties
    UNION
    SELECT 'crm:' || contact_id, email, phone FROM crm_contact_updates
), points AS (
    SELECT party_id, 'email' AS kind, email AS point FROM versions WHERE trim(email, ' ') <> ''
    UNION
    SELECT party_id, 'phone', phone FROM versions WHERE trim(phone, ' ') <> ''
), held AS (
    SELECT 'exact_email' AS ruleset, party_id, point AS match_key FROM points WHERE kind = 'email'
    UNION
    SELECT 'email_phone', party_id, lower(trim(point, ' ')) AS match_key FROM points
    WHERE kind = 'email' AND match_key LIKE '%@%'
      AND match_key NOT LIKE 'info@%' AND match_key NOT LIKE 'support@%'
    UNION
    SELECT 'email_phone', party_id, regexp_replace(point, '[^0-9]', '', 'g') AS match_key
    FROM points WHERE kind = 'phone' AND length(match_key) >= 7
), usable AS (
    SELECT * FROM held
    QUALIFY ruleset = 'exact_email' OR count(*) OVER (PARTITION BY ruleset, match_key) <= 10
), edges AS (
    SELECT DISTINCT ruleset, a.party_id AS here, b.party_id AS there
    FROM usable a JOIN usable b USING (ruleset, match_key)
), reached AS (
    SELECT unnest(['exact_email', 'email_phone']) AS ruleset, party_id, party_id AS here
    FROM versions
    UNION
    SELECT ruleset, party_id, there FROM reached JOIN edges USING (ruleset, here)
)
SELECT ruleset, party_id, min(here) AS unified_id,
       count(*) OVER (PARTITION BY ruleset, min(here)) AS party_count,
       (SELECT count(*) FROM points WHERE points.party_id = reached.party_id) AS point_count
FROM reached GROUP BY ruleset, party_id
