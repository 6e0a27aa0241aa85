"""Load replays, dry runs and table maintenance."""
