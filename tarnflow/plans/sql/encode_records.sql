SELECT record_id, to_base64(encode(regexp_replace(payload, '[\r\n]', '', 'g') || chr(10))) AS data
FROM (${message_readings})
