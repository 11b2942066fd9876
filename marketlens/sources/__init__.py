"""Readers: raw stored tables, listing pages, deliveries and landed files."""
