"""statlake.sources."""
