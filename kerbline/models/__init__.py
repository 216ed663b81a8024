"""Features, training, scoring and persistence for the isolation forest and tire-wear models."""
