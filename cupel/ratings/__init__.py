"""Title ratings maintained from full snapshots and a change data capture (CDC) feed."""
