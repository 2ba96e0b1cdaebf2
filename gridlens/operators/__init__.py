"""DataFrame -> DataFrame building blocks: positions, injection, features, detectors, scoring, monitoring."""
