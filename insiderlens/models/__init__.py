"""Models for ranking alerts and imputing missing values."""
