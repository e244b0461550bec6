"""Query plans shared by the operators: skew-tolerant ordered scans and range overlays."""
