-- uses: links_by_state
SELECT party_id,
       max(unified_id) FILTER (state = 'extract') AS old_unified_id,
       max(unified_id) FILTER (state = 'updated') AS new_unified_id
FROM links_by_state GROUP BY party_id
HAVING old_unified_id IS DISTINCT FROM new_unified_id
