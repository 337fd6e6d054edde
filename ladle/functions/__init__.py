"""Column expressions shared by the operators. All are Spark built-ins, so
they stay inside whole-stage code generation."""
