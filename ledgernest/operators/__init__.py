"""DataFrame operators of the event job and of the feed reports around it."""
