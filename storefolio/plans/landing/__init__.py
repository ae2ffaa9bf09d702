"""Classification and extraction into the two landing tables."""
