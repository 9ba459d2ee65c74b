WITH payloads AS (FROM energy_messages)
SELECT * FROM (${payload_readings}) WHERE doc IS NOT NULL
