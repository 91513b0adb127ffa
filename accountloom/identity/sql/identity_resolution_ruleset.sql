-- uses: links_by_state
SELECT party_id, unified_id, count(*) OVER (PARTITION BY unified_id) AS party_count
FROM links_by_state WHERE state = 'extract'
