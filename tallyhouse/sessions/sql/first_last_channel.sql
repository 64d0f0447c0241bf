SELECT userid, first_channel, last_channel FROM ${session_touch_sequence} WHERE seq = 1
