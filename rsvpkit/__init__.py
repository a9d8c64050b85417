"""rsvpkit: batch and streaming analytics over a log of event-RSVP messages.

The package turns a message log (Kafka records, or Parquet copies with the
same columns) into parsed messages, keyed lookup tables and hourly reports.
Every operator is a DataFrame-to-DataFrame function, so batch jobs and
Structured Streaming jobs share one implementation.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
