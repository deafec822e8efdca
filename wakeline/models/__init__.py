"""Small statistical models, fitted and applied as DataFrame aggregations."""
