"""Activity by game and by provider."""
