"""Column expressions for object keys, timestamps, CSV and JSON messages. All run in the JVM."""
