"""Statistical models for data validation and imputation."""
