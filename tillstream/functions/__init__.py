"""Column expressions for time arithmetic, money, JSON and log lines. All are evaluated in the JVM."""
