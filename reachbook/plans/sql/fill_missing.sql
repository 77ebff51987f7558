SELECT * REPLACE (coalesce(payment_amount::VARCHAR, '#N/A') AS payment_amount) FROM payment_events
