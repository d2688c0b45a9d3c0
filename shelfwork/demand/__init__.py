"""Patron demand analytics: trending titles, hold queues, purchase alerts and estimates."""
