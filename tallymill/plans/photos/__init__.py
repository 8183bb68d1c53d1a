"""Age estimation from photos or their embeddings."""

from tallymill.plans.photos.age import embedding_regression_head, photo_age_model

__all__ = ["embedding_regression_head", "photo_age_model"]
