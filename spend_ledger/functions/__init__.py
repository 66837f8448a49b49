"""Column expressions for text, amounts, dates and CSV records. All of them run in the JVM."""
