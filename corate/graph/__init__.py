"""Graph algorithms on the catalogue, where edges connect movies that share raters."""
