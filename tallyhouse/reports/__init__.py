"""Read-only analyses and data-quality audits."""
