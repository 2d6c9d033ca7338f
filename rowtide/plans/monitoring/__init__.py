"""CDC pipeline monitoring: events, lag, volume and data profiles."""
