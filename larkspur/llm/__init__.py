"""Operations for preparing language-model training data: scoring, de-duplication, redaction, packing and search."""
