"""DataFrame operators: matching, rules, leave, paging, analytics, quality, clusters."""
