"""The management report: the four core analyses, their chart data and a summary."""
