SELECT sessionid, userid, channel, ts, refunded, amount FROM ${joined_rows} WHERE amount IS NOT NULL
