"""Ready-made analyses, one module per workload; each query takes (spark, source_dir)."""
