SELECT * FROM ${price_incremental_upsert}
