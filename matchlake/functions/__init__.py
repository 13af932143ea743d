"""Column expressions for exact rounding, game metrics, time handling and strict JSON parsing."""
