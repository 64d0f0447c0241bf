SELECT userid, sessionid, channel, ts, year_month, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text,
       refunded, amount, amount IS NOT NULL AS is_paid, NOT refunded AS is_unrefunded,
       if(NOT refunded, amount, 0) AS net_amount
FROM ${joined_rows}
