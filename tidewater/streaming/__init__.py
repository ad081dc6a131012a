"""Structured Streaming jobs: incremental ingest, live category sales and file landing.

Every job runs with a durable checkpoint and an ``availableNow`` trigger:
it processes everything that has arrived, stops, and on the next run reads
only what arrived since.  Restarts never lose or repeat input.
"""
