-- The newest product row of each exact, non-blank email.
SELECT * FROM product_usage
WHERE trim(user_email, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY snapshot_date DESC, record_id DESC) = 1
