"""Models trained on titles, body measurements and purchases."""
