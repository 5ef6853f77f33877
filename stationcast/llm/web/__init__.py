"""Web archive (WARC) support and main text extraction from web pages."""
