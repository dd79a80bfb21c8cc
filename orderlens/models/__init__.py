"""Statistical models: logits and least squares on MLlib, bases, smooths and forests."""
