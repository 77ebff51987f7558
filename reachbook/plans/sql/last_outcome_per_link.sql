SELECT phone_number, url,
       if(status = 'payment_successful', 'Success', '#N/A') AS payment_success,
       if(status = 'payment_failed', 'Failed', '#N/A') AS payment_failed
FROM payment_events
QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no DESC) = 1
