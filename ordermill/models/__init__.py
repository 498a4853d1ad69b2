"""Models trained on curated orders and the product feed."""
