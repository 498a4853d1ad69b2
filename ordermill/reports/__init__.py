"""Business reports over curated orders."""
