"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns an unstarted writer, so the caller chooses the
trigger: ``drain(writer)`` for a scheduled run, or ``follow(writer)`` for a long-running query.
"""
