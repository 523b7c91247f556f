"""Column expressions shared by the jobs; all built-in, so they stay inside whole-stage codegen."""
