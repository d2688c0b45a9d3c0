"""Failed check-ins: items that were sent into transit while their loan stayed open."""
