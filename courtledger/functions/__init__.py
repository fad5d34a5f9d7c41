"""Column expressions for text, numbers, dates, JSON cells and CSV lines. All run natively in the JVM."""
