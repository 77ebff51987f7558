SELECT row_no, status, if(status = 'payment_failed', 'Failed', '#N/A') AS payment_failed
FROM payment_events
