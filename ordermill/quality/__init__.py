"""Data quality audits for the source feeds and the stored layers."""
