"""Statistical models fitted to ticks and bars."""
