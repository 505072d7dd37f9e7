"""statlake.plans."""
