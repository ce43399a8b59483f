"""Column expressions built from Spark's functions: liveness, batch numbers,
outreach and case tag strings, workbook names and market prefix matching."""
