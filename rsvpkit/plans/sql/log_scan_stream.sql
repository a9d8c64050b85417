SELECT "partition", "offset", value FROM rsvp_log
