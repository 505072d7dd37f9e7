"""Operations on training text: tokens, duplicates, quality, language, personal data and leaks."""
