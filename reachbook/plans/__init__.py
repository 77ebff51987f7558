"""The combined report and the transformations that build it."""
