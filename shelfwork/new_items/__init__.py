"""Weekly report of titles with newly added copies."""
