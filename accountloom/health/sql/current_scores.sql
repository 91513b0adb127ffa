-- Each account's signals and scores on all data.
-- uses: dated_scores
SELECT * FROM dated_scores WHERE score_date = DATE '9999-12-31'
