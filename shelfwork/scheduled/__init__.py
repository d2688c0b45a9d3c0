"""Scheduled job execution: settings, the run log and recovery drills."""
