"""Transaction sources: stored tables, topics, and replay of a table into a topic."""
