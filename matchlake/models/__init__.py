"""Models fitted to the match history: ratings, forecasts, clustering and recommendations."""
