"""Column expressions built from native Spark functions, which run without Python workers."""
