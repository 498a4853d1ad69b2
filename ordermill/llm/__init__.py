"""Text corpus preparation for LLM training. The rest of ordermill does not depend on it."""
