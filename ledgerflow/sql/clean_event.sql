SELECT * FROM c_event
