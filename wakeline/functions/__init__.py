"""Column expressions for timestamps, JSON Lines, geometry and the small-craft suitability rule."""
