SELECT phone_number, url, count(*) AS events,
       count(*) FILTER (status IN ('clicked', 'payment_successful')) AS clicks,
       first(amount ORDER BY row_no) AS first_amount,
       last(status ORDER BY row_no) AS last_status,
       if(last_status = 'payment_successful', 'Success', '#N/A') AS payment_success,
       if(last_status = 'payment_failed', 'Failed', '#N/A') AS payment_failed
FROM payment_events
GROUP BY phone_number, url
