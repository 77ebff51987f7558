SELECT *, 'voice' AS channel FROM voice_calls
UNION ALL BY NAME
SELECT *, 'sms' AS channel FROM sms_messages
