"""Lead-to-ad attribution coverage: rates, causes of untracked leads, and regression detection."""
