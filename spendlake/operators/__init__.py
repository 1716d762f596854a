"""DataFrame-to-DataFrame jobs: cleaning, dimensional model, reports, checks."""
