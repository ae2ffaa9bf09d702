"""Models trained on the stored documents."""
