"""Body measurements and garment fit analysis."""
