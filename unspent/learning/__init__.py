"""Machine learning models trained on historical closed cycles."""
