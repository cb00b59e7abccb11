"""Structured Streaming jobs: event-time window averages with an exact
per-reading watermark, running word counts, redelivery removal, contact
synchronisation, model scoring and log archiving. Every job keeps its read
position and state in a checkpoint folder and resumes from it after a stop."""
