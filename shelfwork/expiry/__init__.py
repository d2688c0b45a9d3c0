"""Reminders for patrons whose library card is about to expire."""
