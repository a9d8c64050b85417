SELECT topic, "partition", "offset", "timestamp", value FROM rsvp_log
