SELECT phone_number, url, count(*) FILTER (status IN ('clicked', 'payment_successful')) AS clicks
FROM payment_events
GROUP BY phone_number, url
