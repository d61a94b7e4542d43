SELECT * FROM movement_rows WHERE movement_id IS NOT NULL AND usage_qty IS NOT NULL
