"""Jobs over the source tables: per-report jobs, zone stage jobs and SQL over the zones."""
