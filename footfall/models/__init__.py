"""Models fitted to navigation traffic and session history."""
