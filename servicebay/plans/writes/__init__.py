"""Jobs that write to the store: data loads and validated inserts, updates and deletes."""
