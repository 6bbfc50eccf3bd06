"""DataFrame-to-DataFrame operators over sensor envelopes, readings, windows and run results."""
