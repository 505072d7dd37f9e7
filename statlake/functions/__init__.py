"""statlake.functions."""
