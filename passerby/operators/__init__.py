"""DataFrame-to-DataFrame operators: cleaning, sites, measures, audits, reports and planning."""
