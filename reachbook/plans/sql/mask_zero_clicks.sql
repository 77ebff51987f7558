SELECT phone_number, url,
       coalesce((sum(1) FILTER (status IN ('clicked', 'payment_successful')))::VARCHAR, '#N/A')
           AS clicked
FROM payment_events
GROUP BY phone_number, url
