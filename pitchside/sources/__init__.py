"""Input tables, the raw match feed, and warehouse storage."""
