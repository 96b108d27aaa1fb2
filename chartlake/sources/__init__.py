"""Data sources and storage: servers, page files, extracts and tables."""
