"""Column helpers: lenient coercion, topic patterns and deterministic draws."""
