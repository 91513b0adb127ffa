-- uses: parties
SELECT party_id, source_name, min(party_id) OVER person AS unified_id,
       count(*) OVER person AS party_count
FROM parties
WINDOW person AS (
    PARTITION BY email, CASE WHEN trim(email, ' ') <> '' THEN NULL ELSE party_id END)
