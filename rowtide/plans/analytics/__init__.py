"""Analytics jobs that use change history or combine several tables."""
