-- uses: invalid_messages
SELECT * EXCLUDE (entity) FROM invalid_messages WHERE entity = 'inventory'
