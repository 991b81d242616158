"""Training, saving and evaluating models."""
