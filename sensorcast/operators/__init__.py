"""DataFrame -> DataFrame operators; each returns a lazy plan for Catalyst."""
