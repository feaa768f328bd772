"""Statistical estimates and machine learning models built on the fact table."""
