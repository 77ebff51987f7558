WITH events AS (
    SELECT *,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) OVER link AS clicks,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
)
SELECT * EXCLUDE (last_status),
       if(last_status = 'payment_successful', 'Success', '#N/A') AS payment_success,
       if(last_status = 'payment_failed', 'Failed', '#N/A') AS payment_failed
FROM events
