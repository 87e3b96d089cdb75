"""Statistical models fitted on and applied to company fundamentals."""
