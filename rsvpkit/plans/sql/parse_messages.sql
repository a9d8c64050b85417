SELECT "partition", "offset", mtime, event_id, event_name, event_time, group_id, group_name, group_city, group_country, group_state, topic_names FROM messages
