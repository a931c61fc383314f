"""Models trained on the feeds: recommendations, scores, segments and forecasts."""
