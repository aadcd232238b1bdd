"""Column expressions for text, time, JSON and comment arrays. None of them triggers a shuffle."""
