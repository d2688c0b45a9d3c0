"""Catalogue-wide queries: identifiers, duplicate detection, shelf lists and title summaries."""
