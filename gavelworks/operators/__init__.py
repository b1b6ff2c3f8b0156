"""DataFrame transformations. The current time and all limits are passed as arguments."""
