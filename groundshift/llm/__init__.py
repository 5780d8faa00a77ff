"""Text-corpus preparation for language-model training: language, quality, repeats, secrets, tokens, archives."""
