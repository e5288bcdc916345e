"""Main text extraction from web pages using a DOM node classifier."""
