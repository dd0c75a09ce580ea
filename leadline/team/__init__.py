"""Monthly metrics and rankings for sellers, SDRs (lead qualifiers) and evaluators."""
