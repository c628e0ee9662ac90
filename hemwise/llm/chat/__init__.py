"""Convert conversations into training examples."""
