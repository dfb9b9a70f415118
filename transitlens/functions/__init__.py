"""Column helpers: clock conversions, day types, text and geometry."""
