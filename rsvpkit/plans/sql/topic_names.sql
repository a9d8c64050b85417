SELECT "partition", "offset", coalesce(topic_names, []::VARCHAR[]) AS topic_names FROM messages WHERE is_object
