"""Models: the suitability tree, the departure forecast and boat detectors."""
