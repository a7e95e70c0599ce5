"""DataFrame operators: features, quality, reports, detection, explanation, audits, drift."""
