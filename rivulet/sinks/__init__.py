"""File sinks and sinks into external systems through injected clients."""
