SELECT symbol, trade_date, local_time::TIMESTAMP AS bar_start,
       volume::DOUBLE * close_price AS turnover
FROM ${ingest_price_history}
