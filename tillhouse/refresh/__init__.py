"""Full refresh from source files to marts, and post-refresh validation."""
