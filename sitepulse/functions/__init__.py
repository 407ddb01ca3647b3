"""Column-to-Column helpers. They stay inside Spark's generated code."""
