SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       if(bar_time[11:19] SIMILAR TO ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d', bar_time[1:19], NULL)
           AS local_time,
       fetched_at
FROM ${dated_fetches}
WHERE trade_date IS NOT NULL
