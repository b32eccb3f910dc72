SELECT * EXCLUDE (row_count) FROM {{stream_action_calendar}}
