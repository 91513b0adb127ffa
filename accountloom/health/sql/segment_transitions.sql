-- uses: dated_scores
SELECT score_date, from_segment, band AS to_segment, count(*) AS accounts,
       coalesce(sum(annual_revenue), 0)::BIGINT AS annual_revenue
FROM (SELECT *, lag(band) OVER (PARTITION BY account_id ORDER BY score_date) AS from_segment
      FROM dated_scores WHERE score_date <= DATE '2025-03-31')
WHERE from_segment IS NOT NULL
GROUP BY ALL
