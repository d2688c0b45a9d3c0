"""Outgoing messages: jobs queue them in outbox tables, and a separate dispatch step sends them."""
