"""Reading and writing tables, landing files and per-run versioned stores."""
