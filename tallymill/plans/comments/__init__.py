"""Comment moderation: tokenization, TF-IDF weights and toxicity classifiers."""

__all__ = []
