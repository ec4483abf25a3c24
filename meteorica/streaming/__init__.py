"""Structured Streaming versions of the incremental jobs (see :mod:`meteorica.streaming.jobs`)."""
