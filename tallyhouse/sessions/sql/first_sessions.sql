SELECT userid, sessionid, channel, ts FROM ${session_touch_sequence} WHERE seq = 1
