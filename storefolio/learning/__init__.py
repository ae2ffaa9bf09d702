"""Models trained on the stored documents, for cases that hard-coded rules cannot handle."""
