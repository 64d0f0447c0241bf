SELECT * FROM ${first_last_channel}
