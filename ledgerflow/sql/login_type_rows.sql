SELECT src_line, id, event_timestamp, user_id, event_name FROM p_event WHERE event_name IN ('login', '2falogin', 'login_api')
