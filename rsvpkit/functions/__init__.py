"""Column expressions: envelope codec, message parsing, ids, topics and time."""
