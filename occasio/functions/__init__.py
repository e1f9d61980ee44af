"""Column expressions: native Spark functions only, so they stay in codegen."""
