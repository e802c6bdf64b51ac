"""Value charts, draft pick pricing, and career outcomes of drafted players."""
