"""Parse sportsbook and league responses into typed rows."""
