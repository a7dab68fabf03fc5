"""Feed loading, raw file scans and model sinks (CSV export, versioned publication, report history)."""
