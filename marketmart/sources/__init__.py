"""Readers and parsers of landed feeds: pages, holdings, prices and indicators."""
