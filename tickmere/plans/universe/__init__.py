"""Extract the ticker universe from constituent pages and track its changes over time."""
