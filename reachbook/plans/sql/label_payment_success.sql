SELECT row_no, status, if(status = 'payment_successful', 'Success', '#N/A') AS payment_success
FROM payment_events
