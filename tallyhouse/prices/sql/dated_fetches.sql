SELECT *,
       if(bar_time[1:10] SIMILAR TO '\d{4}-\d\d-\d\d' AND bar_time NOT LIKE '0000%',
          try_cast(bar_time[1:10] AS DATE), NULL) AS trade_date
FROM price_history
