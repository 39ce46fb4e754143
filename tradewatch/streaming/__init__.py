"""Live jobs over the trade and labelled topics, as Structured Streaming queries."""
