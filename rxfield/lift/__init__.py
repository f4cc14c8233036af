"""Analysis of prescription lift after sales calls, by channel."""
