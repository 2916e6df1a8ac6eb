"""DataFrame-to-DataFrame operators: cleaning, checks, reports, identity and attendance."""
