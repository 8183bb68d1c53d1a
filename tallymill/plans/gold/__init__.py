"""Gold flotation: sensor data validation and gold recovery models."""

__all__ = []
