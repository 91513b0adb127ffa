-- The newest vendor row of each exact, non-blank domain.
SELECT * FROM firmographic_enrichment
WHERE trim(domain, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY snapshot_date DESC, record_id DESC) = 1
