WITH events AS (
    SELECT *,
           count(*) FILTER (status = 'payment_successful') OVER link AS successes,
           row_number() OVER (link ORDER BY row_no DESC) - 1 AS later_events,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
)
SELECT phone_number, url, successes, row_no AS success_row_no, payment_amount, later_events,
       last_status
FROM events
WHERE status = 'payment_successful' AND last_status IS DISTINCT FROM 'payment_successful'
QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no DESC) = 1
