"""Service visit details: tasks, parts and warranty coverage."""
