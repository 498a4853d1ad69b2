"""Business logic for each layer, expressed as DataFrame transformations."""
