"""Main content extraction from web pages, using gradient-boosted trees over DOM node features."""
