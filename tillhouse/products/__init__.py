"""Product relationships: market basket analysis, entity resolution and cross-region matching."""
