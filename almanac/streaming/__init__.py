"""Micro-batch refresh of the daily and status tables with Structured Streaming."""
