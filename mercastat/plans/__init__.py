"""Analysis tables shared across jobs. The single source of truth for business definitions."""
