WITH payloads AS (FROM game_messages)
${payload_games}
