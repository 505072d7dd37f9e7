"""statlake.operators."""
