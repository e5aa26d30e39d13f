"""Models trained on ratings and catalog text."""
