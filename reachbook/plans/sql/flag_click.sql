SELECT row_no, status, if(status IN ('clicked', 'payment_successful'), 1, 0) AS click
FROM payment_events
