"""The Structured Streaming jobs, their savepoints, and a manager that runs them by name."""
