"""DataFrame-in, DataFrame-out reports: panels, periods, losses, products, customers, cohorts."""
