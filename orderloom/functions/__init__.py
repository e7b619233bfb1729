"""Native column expressions. Each business formula is defined here once and runs in the JVM."""
