"""The standard reports: seven results, their chart data, display tables and Markdown page."""
