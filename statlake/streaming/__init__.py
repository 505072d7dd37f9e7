"""statlake.streaming."""
