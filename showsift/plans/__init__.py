"""Business logic for the show catalog, expressed as DataFrame transformations."""
