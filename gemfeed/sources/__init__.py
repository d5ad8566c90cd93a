"""Readers for the shop tables and feeds, and the sinks that write results."""
