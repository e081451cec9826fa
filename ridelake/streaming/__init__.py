"""Ride message topics: decoding, event-time windows, sessions and stream jobs."""
