"""Statistical models built on cleaned order lines."""
