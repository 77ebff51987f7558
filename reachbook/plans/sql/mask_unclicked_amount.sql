SELECT row_no, phone_number, url,
       count(*) FILTER (status IN ('clicked', 'payment_successful'))
           OVER (PARTITION BY phone_number, url) AS clicks,
       if(clicks > 0, payment_amount::VARCHAR, '#N/A') AS payment_amount
FROM payment_events
