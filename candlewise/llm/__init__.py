"""Operations for preparing language-model training text: dedup, filters, tokens and scores."""
