"""DataFrame-to-DataFrame operators: catalog, search, reports, orders, lifecycle, accounts, integrity."""
