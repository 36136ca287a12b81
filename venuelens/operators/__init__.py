"""DataFrame-to-DataFrame operators; constants of the business rules are keyword defaults."""
