"""Sources: stored tables, text folders and the message topic."""
