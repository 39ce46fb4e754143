"""DataFrame -> DataFrame building blocks: detection, points and dashboard views."""
