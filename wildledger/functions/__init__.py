"""Column expressions: parsing, vocabularies, harmonisation rules and geometry. All run inside the JVM."""
