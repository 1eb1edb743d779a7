"""End-to-end report plans built from the operators: ranked report, call plan, delivery."""
