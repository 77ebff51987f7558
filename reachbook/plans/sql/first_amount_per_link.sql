SELECT phone_number, url, amount AS first_amount
FROM payment_events
QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no) = 1
