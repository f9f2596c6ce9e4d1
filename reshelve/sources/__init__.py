"""Document sources and sinks outside a store: captured traffic and search clusters."""
