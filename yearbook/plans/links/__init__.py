"""Jobs that extract and analyze links from web pages."""
