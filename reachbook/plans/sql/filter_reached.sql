SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
