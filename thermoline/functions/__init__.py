"""Column expressions: line, field and token rules, JVM number text."""
